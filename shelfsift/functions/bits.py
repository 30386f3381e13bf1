"""Bitmaps of row numbers, split into blocks and small enough to broadcast instead of shuffling the rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Each block is a bigint with one bit per consecutive row number.
_BLOCK_BITS = 64


def block_index(col_name: str) -> Column:
    """Return the index of the bitmap block that contains the column's value."""
    return expr(f"{col_name} div {_BLOCK_BITS}")


def bit_in_block(col_name: str) -> Column:
    """Return the bitmask for the column's value within its block."""
    return expr(f"shiftleft(1L, int({col_name} % {_BLOCK_BITS}))")
