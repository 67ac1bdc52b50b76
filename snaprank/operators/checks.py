"""Table constraint checks as queries: keys, not-null, references, domains.

Each check returns the violating key values with their row counts, so a
check over a large table shuffles only the keys it inspects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_KEYS = 250_000


def key_text(cols: Sequence[str]) -> Column:
    """Key parts as text joined by '|', null parts written as 'null'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def primary_key_violations(df: DataFrame, table: str, name: str, cols: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, and keys with a null part."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counted.where((F.col("row_count") > 1) | _any_null(cols))
    return bad.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                      key_text(cols).alias("key_value"), "row_count")


def unique_violations(df: DataFrame, table: str, name: str, cols: Sequence[str]) -> DataFrame:
    """Keys without null parts held by two or more rows."""
    full = df.where(~_any_null(cols))
    counted = full.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    return counted.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                          key_text(cols).alias("key_value"), "row_count")


def foreign_key_violations(child: DataFrame, parent: DataFrame, table: str, name: str,
                           child_cols: Sequence[str], parent_cols: Sequence[str]) -> DataFrame:
    """Child keys (without null parts) that match no parent row.

    Keys of a large parent are dealt to as many tasks as it takes for each to
    hold about `TASK_KEYS` of them, before they are counted: so no task needs
    more memory when the tables grow.
    """
    keys = child.where(~_any_null(child_cols)).select(*child_cols, F.lit(1).alias("_child"))
    ref = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)], F.lit(0).alias("_child"))
    both, tasks = keys.union(ref), parent.count() // TASK_KEYS + 1
    if tasks > 1:
        both = both.repartition(tasks, *child_cols)
    missing = (both.groupBy(*child_cols).agg(F.sum("_child").alias("row_count"), F.min("_child").alias("_alone"))
               .where("_alone = 1"))
    return missing.select(F.lit(table).alias("child_table"), F.lit(name).alias("constraint_name"),
                          key_text(child_cols).alias("key_value"), "row_count")


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose non-null value lies outside `allowed` (a null passes, as
    in a table check constraint)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
