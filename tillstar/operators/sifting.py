"""Semi and anti joins that avoid shuffling most of a large table when few of its rows match a key list.

The key list may be of any size. If Spark can broadcast it, it is joined directly in one pass over the rows.
Otherwise only a Bloom filter of its keys is broadcast, which has a fixed maximum size.
Rows that fail the filter cannot match and are not shuffled. The rest are joined with the key list
itself, so the result is exact. The join keys must have the same types on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, lit, pmod, xxhash64

from tillstar.functions.bit_sets import block_and_bit
from tillstar.operators.joins import is_broadcastable

# Gives a 3% false positive rate for a million keys.
FILTER_BITS = 2**25


def rows_on_list(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], n_bits: int = FILTER_BITS
) -> DataFrame:
    """Return the rows whose keys appear in ``listed`` (left semi join)."""
    candidates = (
        rows
        if is_broadcastable(listed.select(*keys))
        else _split_by_bloom_filter(rows, listed, keys, n_bits)[0]
    )
    return candidates.join(listed, list(keys), "left_semi").select(*rows.columns)


def rows_off_list(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], n_bits: int = FILTER_BITS
) -> DataFrame:
    """Return the rows whose keys do not appear in ``listed`` (left anti join).

    If ``listed`` is too large to broadcast, both sides are read twice, so they should be materialised.
    """
    if is_broadcastable(listed.select(*keys)):
        return rows.join(listed, list(keys), "left_anti").select(*rows.columns)
    candidates, unmatched = _split_by_bloom_filter(rows, listed, keys, n_bits)
    return unmatched.unionByName(candidates.join(listed, list(keys), "left_anti"))


def _split_by_bloom_filter(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], n_bits: int
) -> list[DataFrame]:
    """Split the rows into possible matches and definite non-matches."""
    block, bit = block_and_bit(pmod(xxhash64(*keys), lit(n_bits)))
    bloom_filter = listed.groupBy(block.alias("_block")).agg(bit_or(bit).alias("_bits"))
    joined = rows.join(broadcast(bloom_filter), block == col("_block"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit) != 0
    return [
        joined.filter(condition).drop("_block", "_bits")
        for condition in (might_match, ~might_match)
    ]
