"""Keyed upserts and sequence numbering.

Both upserts are a single full outer join on the key, so each side is
shuffled once and every output row is decided locally; applying the same
changes twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    b = base.select(key, F.struct(*[c for c in base.columns if c != key]).alias("_b"))
    c = changes.select(key, F.struct(*[c for c in changes.columns if c != key]).alias("_c"))
    return b.join(c, key, "full")


def upsert_rows(base: DataFrame, changes: DataFrame, key: str,
                replaced: Sequence[str], kept: Sequence[str]) -> DataFrame:
    """Replace `replaced` columns of keys present in `changes` (nulls
    included), keep `kept` columns from `base` (null for new keys); keys
    without a change keep their base row."""
    j = _join(base, changes, key)
    has_change = F.col("_c").isNotNull()
    cols = [F.when(has_change, F.col(f"_c.{c}")).otherwise(F.col(f"_b.{c}")).alias(c) for c in replaced]
    cols += [F.col(f"_b.{c}").alias(c) for c in kept]
    return j.select(key, *cols)


def upsert_fields(base: DataFrame, changes: DataFrame, key: str,
                  merged: Sequence[str], kept: Sequence[str]) -> DataFrame:
    """Field-by-field merge: a change's non-null value wins, otherwise the
    base value stays; `kept` columns come from `base`; new keys are inserted."""
    j = _join(base, changes, key)
    cols = [F.coalesce(F.col(f"_c.{c}"), F.col(f"_b.{c}")).alias(c) for c in merged]
    cols += [F.col(f"_b.{c}").alias(c) for c in kept]
    return j.select(key, *cols)


def number_rows(df: DataFrame, start: int, column: str = "seq") -> DataFrame:
    """Give every row a distinct id start, start+1, ... without a global sort.

    `monotonically_increasing_id` holds the partition id in its upper 31 bits
    and the row's index inside the partition in its lower 33 bits.  Each
    partition's offset is the number of rows in the partitions before it (a
    tiny aggregate with one row per partition, broadcast back), so rows are
    numbered where they are and no task ever holds more than its own
    partition.  The tagged rows are checkpointed in the session's shared
    checkpoint folder, so counts and numbering see the same partitions even
    when a task is re-run.
    """
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        column, (F.lit(start) + F.col("_off") + index).cast("long"))
    return numbered.drop("_part", "_pos", "_off")
