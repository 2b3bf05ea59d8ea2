"""DataFrame helpers shared by the operators: document keys, materialization and skew-aware joins."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillstar.session import default_settings
from tillstar.sources.scratch import stored

DOCUMENT_KEY = ["id", "digest"]
NULL_ID_SENTINEL = 2**63 - 1

_MAX_HOT_KEYS = 2000
_ROWS_PER_SALT = 200
_PARTITIONS_PER_TASK = 8
_STAGING_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def document_id() -> Column:
    """Return ``doc_id``, replacing null with the maximum bigint so it sorts last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce("text", lit(""))


def key_columns(*extra_hash_cols: str) -> list[Column]:
    """Return the ``id`` and ``digest`` columns, which identify documents even when ids are duplicated or null."""
    return [
        document_id().alias("id"),
        xxhash64(text_or_empty(), *extra_hash_cols).alias("digest"),
    ]


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``digest``, with the ``text`` as bytes, its minimum ``id`` and its row count ``n_rows``."""
    texts_df = docs.select(*key_columns(), text_or_empty().cast("binary").alias("text"))
    return texts_df.groupBy("digest").agg(
        F.min("id").alias("id"), row_count(), first("text").alias("text")
    )


def row_count() -> Column:
    """Count the rows in a group as ``n_rows``, the column name :func:`salted_join` expects."""
    return count("*").alias("n_rows")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their shard count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and write it to the cluster's shared storage, so it survives executor loss."""
    with default_settings(df.sparkSession, _STAGING_SETTINGS):
        return stored(df)


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame much smaller than the corpus, so each task processes several shuffle partitions.

    Shuffle partitions are sized for the full corpus, and Spark retains metadata for every task, however small.
    The target task count still scales with the shuffle partition count, and is at least one per core.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark) // _PARTITIONS_PER_TASK,
        )
    )


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Coalesce and :func:`materialize` a table much smaller than the corpus, avoiding one file per shuffle partition."""
    return materialize(coalesce_partitions(df))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus. Spark's compressed-size estimate is unreliable."""
    return df.hint("merge")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_counts_df: DataFrame,
    salt_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting hot keys by a hash of ``salt_by`` to spread them across tasks.

    ``key_counts_df`` holds the ``n_rows`` of each join key. Only the hashes of the 2,000 most frequent keys are
    broadcast; no other key can account for more than 1/2,000 of the rows.
    """
    hash_col, n_salts_col, salt_col = (
        _unique_column_name(base_name, skewed_df, lookup_df)
        for base_name in ("tag", "n_salts", "salt")
    )
    required_salts = least(
        ceil(col("n_rows") / _ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(skewed_df.sparkSession)),
    )
    hot_keys_df = key_counts_df.filter(col("n_rows") > _ROWS_PER_SALT).select(
        xxhash64(*join_keys).alias(hash_col), "n_rows"
    )
    hot_keys_df = broadcast(
        hot_keys_df.orderBy(desc("n_rows"), hash_col)
        .limit(_MAX_HOT_KEYS)
        .select(hash_col, required_salts.alias(n_salts_col))
    )
    salt_count = coalesce(n_salts_col, lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            df.withColumn(hash_col, xxhash64(*join_keys))
            .join(hot_keys_df, hash_col, "left")
            .withColumn(salt_col, salt_expr)
            .drop(hash_col, n_salts_col)
        )

    salted_df = add_salt(skewed_df, pmod(xxhash64(*salt_by), salt_count))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(
        disable_broadcast(replicated_df), [*join_keys, salt_col], how
    ).drop(salt_col)


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once."""
    temp_col = _unique_column_name("fields", docs)
    docs = docs.withColumn(temp_col, struct_expr)
    return docs.withColumns(
        {field: col(temp_col)[field] for field in docs.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *extra_hash_cols: str,
) -> DataFrame:
    """Left-join findings to ``docs`` and add the columns ``build_columns`` derives from each (null if unmatched).

    ``findings_df`` has at most one row per :data:`DOCUMENT_KEY`. Text-level findings instead have one row per
    ``digest`` with its ``n_rows``, and use a salted join to spread heavily duplicated texts across tasks.
    """
    finding_col = _unique_column_name("found", docs, findings_df)
    is_text_level = "n_rows" in findings_df.columns
    key_aliases = {
        key: _unique_column_name(key, docs, findings_df) for key in DOCUMENT_KEY
    }
    keyed_df = docs.withColumns(
        dict(zip(key_aliases.values(), key_columns(*extra_hash_cols)))
    )
    findings_df = findings_df.withColumn(
        finding_col, struct(*findings_df.columns)
    ).withColumnsRenamed(key_aliases)
    if is_text_level:
        lookup_df = findings_df.select(key_aliases["digest"], finding_col)
        joined_df = salted_join(
            keyed_df,
            lookup_df,
            [key_aliases["digest"]],
            findings_df,
            [key_aliases["id"]],
            "left",
        )
    else:
        joined_df = keyed_df.join(
            disable_broadcast(findings_df.select(*key_aliases.values(), finding_col)),
            list(key_aliases.values()),
            "left",
        )
    return joined_df.withColumns(dict(build_columns(col(finding_col)))).drop(
        finding_col, *key_aliases.values()
    )


def _unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a column name unused by any of ``dfs``. It is deterministic, so query plans can be compared across runs."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
