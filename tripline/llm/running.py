"""Running totals within groups of any size.

One window over a group would hand the whole group to one task. Here every
group is cut into parts that follow one another: a window runs inside each part,
a second one over the totals of a group's parts, and the two are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(
    rows: DataFrame, keys: list[str], part: str, order: list[str], totals: dict[str, Column], xor: bool = False
) -> DataFrame:
    """Add to each row, for every name in `totals`, the sum of its column over the group up to and including the row.

    Groups are those of equal `keys`, none of them null; their rows are ordered by `part`
    and then by `order`. `rows` is read twice, so it must give the same rows again.
    With `xor` the values are combined by exclusive or instead of being added."""
    total = F.bit_xor if xor else F.sum
    plus = Column.bitwiseXOR if xor else Column.__add__
    here = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, part).agg(*[total(c).alias(f"_{n}") for n, c in totals.items()])
    parts = parts.select(*keys, part, *[F.coalesce(total(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in totals])
    summed = rows.select("*", *[total(c).over(here).alias(n) for n, c in totals.items()])
    joined = summed.join(parts, [*keys, part])
    return joined.select(*rows.columns, *[plus(F.col(n), F.col(f"_{n}")).alias(n) for n in totals])
