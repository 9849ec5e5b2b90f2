"""Running sums over an order that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash keys are non-negative; their top bits name one of 1,024 equal ranges.
KEY_BITS = 63
RANGE_BITS = 10


def hash_key(*columns: Column | str) -> Column:
    """A uniform 63-bit key that depends on the columns alone."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def range_of(key: Column | str) -> Column:
    """The range a hash key lies in; ranges follow the order of the keys."""
    return F.shiftright(key, KEY_BITS - RANGE_BITS)


def sums_before(df: DataFrame, groups: Sequence[str], cells: Sequence[str], order: Sequence[str],
                sums: dict[str, Column]) -> DataFrame:
    """Add, for each row, sums over the rows before it in its group.

    The order is ``cells``, then ``order``; a cell is summed by one task, so
    cells must be bounded.  Sums over whole cells, one row each, give every cell
    its start.  ``df`` is read twice and must give the same rows both times.
    Groups and cells must not be null.
    """
    keys = [*groups, *cells]
    in_cell = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys)
        .agg(*(F.sum(value).alias(f"_{name}") for name, value in sums.items()))
        .select(*keys, *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums))
    )
    rows = df.join(starts, keys)
    for name, value in sums.items():
        rows = rows.withColumn(name, F.col(f"_{name}") + F.coalesce(F.sum(value).over(in_cell), F.lit(0)))
    return rows.drop(*(f"_{name}" for name in sums))
