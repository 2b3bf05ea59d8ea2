"""Find strings within edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    explode,
    posexplode,
    size,
    split,
    xxhash64,
)


def edit_patterns(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each string's wildcard patterns, as its id, a prefix hash (``before``) and a suffix hash (``after``).

    A pattern is the string with a wildcard replacing a character or inserted before it. Two strings are
    at most one insertion, deletion or substitution apart if and only if they share a pattern. The prefix
    and suffix around the wildcard are represented by a running XOR of 64-bit (position, character)
    hashes, which keeps the cost linear in the string length.
    """
    # Append a sentinel character to allow a wildcard at the end of the string.
    character_arrays = df.select(
        id_column, array_append(split(text_column, ""), "").alias("characters")
    )
    characters = character_arrays.select(
        id_column,
        size("characters").alias("length"),
        posexplode("characters").alias("place", "character"),
    )
    forward_hash = xxhash64("place", "character")
    reverse_hash = xxhash64(col("length") - col("place"), "character")
    text_window = Window.partitionBy(id_column).orderBy("place")
    running_window = text_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashes = characters.select(
        id_column,
        bit_xor(forward_hash)
        .over(running_window)
        .bitwiseXOR(forward_hash)
        .alias("before"),
        bit_xor(reverse_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(reverse_hash).over(running_window))
        .alias("after"),
        reverse_hash.alias("here"),
    )
    substitution_suffix = col("after")
    insertion_suffix = col("after").bitwiseXOR(col("here"))
    return hashes.select(
        id_column,
        "before",
        explode(array(substitution_suffix, insertion_suffix)).alias("after"),
    )


def single_edit_edges(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect the ids of all distinct strings at edit distance 1."""
    # A pattern matches at most one string per Unicode character, and each is linked only to the smallest id.
    min_id = F.min(id_column).over(Window.partitionBy("before", "after"))
    edges = edit_patterns(df, id_column, text_column).select(
        min_id.alias("a"), col(id_column).alias("b")
    )
    return edges.filter("a != b").distinct()
