"""Boilerplate removal by how many documents of the same host have a line. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillstar.llm.expressions import (
    split_lines,
    span,
    spans_or_empty,
    remove_line_spans,
)
from tillstar.llm.frames import (
    DOCUMENT_KEY,
    materialize_compacted,
    key_columns,
    row_count,
    salted_join,
    materialize,
    join_findings,
)


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 5,
    max_share: float = 0.001,
    min_kept_share: float = 0.5,
    ceiling: int = 20,
) -> DataFrame:
    """Remove the lines that a host repeats across its documents, and reject documents with little else.

    Lines are compared by a 64-bit hash after lower-casing, writing every digit as 0 and evening out
    white space. A line goes from all documents of a host when more than ``max_documents`` of them have
    it and these are more than ``max_share`` of those that have any text. That share never asks for
    more than ``ceiling`` documents, so a large host cannot hide its boilerplate. Blank lines always stay.

    Adds ``kept_text``, ``removed_lines`` (spans of line numbers), ``n_removed_lines``, ``kept_share``
    (of the characters in lines that are not blank) and ``kept``: whether that is ``min_kept_share`` or
    more. A null or blank text stays as it is, with share 0, and is rejected. Null is a host like any
    other. A document counts once however often it has the line, or its row is repeated. For the other
    odd rows see :mod:`tillstar.llm`.
    """
    documents = materialize(_hashed_lines(docs, host).dropDuplicates(DOCUMENT_KEY))
    frequent = materialize_compacted(
        _frequent_lines(documents, max_documents, max_share, ceiling)
    )
    lines = documents.select(*DOCUMENT_KEY, "host", inline("lines"))
    judged = salted_join(
        lines, frequent, ["host", "hash"], frequent, DOCUMENT_KEY, "left"
    )

    goes = col("n_rows").isNotNull()
    number = col("number")
    findings = judged.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(when(goes, span(number, number + 1)))).alias("removed"),
        (F.sum(when(goes, 0).otherwise(col("length"))) / F.sum("length")).alias(
            "kept_share"
        ),
    )

    def results(found: Column) -> dict[str, Column]:
        removed = spans_or_empty(found["removed"])
        return {
            "kept_text": remove_line_spans(col("text"), removed),
            "removed_lines": removed,
            "n_removed_lines": size(removed).cast("long"),
            "kept_share": coalesce(found["kept_share"], lit(0.0)),
            "kept": coalesce(found["kept_share"] >= min_kept_share, lit(False)),
        }

    return join_findings(docs, findings, results, host)


def normalise_line(line: Column) -> Column:
    """A line in lower case, with 0 for every digit and one space between words."""
    single_spaced = regexp_replace(lower(line), r"\s{2,}|[\x09-\x0D]", " ")
    return trim(regexp_replace(single_spaced, "[1-9]", "0"))


def _hashed_lines(docs: DataFrame, host: str) -> DataFrame:
    """Each document's ``host``, and the ``number``, ``length`` and ``hash`` of its ``lines`` that are not blank."""

    def described(line: Column, number: Column) -> Column:
        hashed = xxhash64(normalise_line(line))
        return struct(
            number.alias("number"), length(line).alias("length"), hashed.alias("hash")
        )

    lines = F.filter(
        transform(split_lines(col("text")), described),
        lambda one: one["hash"] != xxhash64(lit("")),
    )
    return docs.select(
        *key_columns(host), xxhash64(host).alias("host"), lines.alias("lines")
    )


def _frequent_lines(
    documents: DataFrame, max_documents: int, max_share: float, ceiling: int
) -> DataFrame:
    """The ``host`` and ``hash`` of each line above both limits, and in ``n_rows`` how many documents have it."""
    hosts = documents.filter(size("lines") > 0).groupBy("host").agg(row_count())
    holders = documents.select(
        "host", explode(array_distinct("lines.hash")).alias("hash")
    )
    counted = (
        holders.groupBy("host", "hash")
        .agg(row_count())
        .filter(col("n_rows") > max_documents)
    )
    limits = hosts.select(
        "host", least(col("n_rows") * max_share, lit(ceiling)).alias("limit")
    )
    return (
        salted_join(counted, limits, ["host"], hosts, ["hash"])
        .filter(col("n_rows") > col("limit"))
        .drop("limit")
    )
