"""Mergeable bitmaps for exact distinct counts of IDs.

IDs are bucketed into blocks of 64, and each block is stored as one bigint bitmap. Bitmaps are merged
with ``bit_or`` and counted with ``bit_count``. Point-of-sale order IDs are sequential, so counting
orders this way shuffles far fewer rows than ``count_distinct``, and never more. Multiple conditional
counts share a single pass, whereas ``count_distinct`` would duplicate every row once per count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
)
from pyspark.sql.types import DataType, IntegralType

from tillstar.schema import INTEGER

_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS


def block_and_bit(
    member_id: Column, id_type: DataType = INTEGER
) -> tuple[Column, Column]:
    """Return the block key and bitmask for an ID. Each non-integer ID gets its own block."""
    lowest_bit = lit(1).cast("bigint")
    if not isinstance(id_type, IntegralType):
        return member_id, lowest_bit
    bit_position = pmod(member_id, _BLOCK_SIZE).cast("int")
    return shiftright(member_id, _BLOCK_BITS), call_function(
        "shiftleft", lowest_bit, bit_position
    )


def count_members(bitmap_col: Column | str) -> Column:
    """Return an aggregate that counts distinct IDs. Each row must hold the fully merged bitmap of one block."""
    return coalesce(F.sum(bit_count(bitmap_col)), lit(0))


def explode_members(
    df: DataFrame, block_col: str, bitmap_col: str, id_col: str
) -> DataFrame:
    """Explode each bitmap into one row per integer ID, stored in ``id_col``."""
    bit_positions = F.filter(
        sequence(lit(0), lit(_BLOCK_SIZE - 1)), lambda pos: getbit(bitmap_col, pos) == 1
    )
    return df.withColumn(id_col, explode(bit_positions)).withColumn(
        id_col, shiftleft(block_col, _BLOCK_BITS) + col(id_col)
    )
