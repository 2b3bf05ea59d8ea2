"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "n_rows",
    "hash",
    "size",
    "start",
    "label",
    "draw",
    "original",
    "a.b",
)
CONFLICTING_RESULT_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "kept_text",
    "licenses",
    "component_id",
    "token_ids",
    "n_tokens",
)


def random_text(
    seed: int,
    n_words: int,
    alphabet: str = "abcdefghijklmnopqrstuvwxyz",
    per_line: int | None = None,
) -> str:
    """Generate a text of random words. Texts from different seeds have no significant overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    ]
    step = per_line or n_words
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, n_words, step))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, tiny and very long texts, null and duplicate ids, and duplicate rows."""
    duplicate_text = random_text(-901, 60, per_line=6)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (9004, " \t\r\n\n"),
        (9005, "Ωne"),
        (9006, random_text(-902, 30_000, per_line=12)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, random_text(-903, 70, per_line=7)),
        (9008, random_text(-904, 70, "äöüßé日本語😀", per_line=7)),
        (None, random_text(-905, 55)),
        (None, None),
        (-3, "a\x00b c\vd\fe"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with extra columns that test for name collisions."""
    docs = make_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return docs.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, *CONFLICTING_RESULT_COLUMNS)
        ),
    )


def collect_and_check_rows(result: DataFrame, rows: list[tuple]) -> list[Row]:
    """Assert that all input rows and pass-through columns are preserved, and return the results in input order."""
    collected = result.collect()
    assert sorted(repr((row.doc_id, row.text)) for row in collected) == sorted(
        repr(row[:2]) for row in rows
    )
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == "mine" for row in collected for name in CONFLICTING_COLUMNS)
    by_document = {(row.doc_id, row.text): row for row in collected}
    return [by_document[row[:2]] for row in rows]


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
