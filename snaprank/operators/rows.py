"""Row picking per key with map-side combinable aggregates.

`max(struct(order..., payload...))` chooses one row per key without sorting
the key's rows: the partial aggregate runs before the shuffle, so a hot key
that holds a third of the table still sends one row per map task.
Struct comparison is field by field with nulls lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             payload: Sequence[str], largest: bool = True) -> DataFrame:
    """One row per `keys`: the one with the largest (or smallest) `order` tuple.

    Returns `keys` + `payload` columns of the chosen row.
    """
    fields = [_as_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    agg = F.max if largest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def mode_value(df: DataFrame, keys: Sequence[str], value: str,
               count_col: str | None = None) -> DataFrame:
    """Most frequent `value` per key; ties go to the largest value.

    Nulls are not counted. With `count_col` the counts already exist per
    (keys, value) and are used as weights.
    """
    base = df.where(F.col(value).isNotNull())
    if count_col is None:
        counted = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    else:
        counted = base.select(*keys, value, F.col(count_col).alias("_n"))
    best = counted.groupBy(*keys).agg(
        F.max(F.struct(F.col("_n"), F.col(value))).alias("_m"))
    return best.select(*keys, F.col(f"_m.{value}").alias("mode_value"),
                       F.col("_m._n").alias("mode_count"))
