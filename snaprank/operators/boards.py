"""Top-k rank boards over many dimension sets and metrics.

All boards of a job are stacked into one long frame (one row per entity,
dimension and metric) and ranked by a single window partitioned by
(board keys, dim, dim_value, metric).  Because the rank is filtered with
`rank <= k` right after the window, Spark plans a partial group limit
before the shuffle and a final one after it: every map task forwards at
most k rows per board value, so even the one-group 'all' board moves
O(k x tasks) rows instead of the whole table, and no second window forces
an extra single-partition exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dim_struct(name: str, expr: Column | None, cond: Column | None) -> Column:
    value = F.lit(None).cast("string") if expr is None else expr.cast("string")
    keep = F.lit(True) if expr is None else expr.isNotNull()
    if cond is not None:
        keep = keep & F.coalesce(cond, F.lit(False))
    return F.struct(F.lit(name).alias("dim"), value.alias("dim_value"), keep.alias("keep"))


def stack_dims(df: DataFrame, dims: Mapping[str, Column | None],
               where: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per entity and dimension; `None` marks an overall board.

    A dimension expression that yields null leaves the entity out of that
    board (missing or empty attribute values); `where` adds a row condition
    to chosen boards (for example, verified creators only).
    """
    where = where or {}
    arr = F.array(*[_dim_struct(n, e, where.get(n)) for n, e in dims.items()])
    return (df.withColumn("_dim", F.explode(arr))
            .where(F.col("_dim.keep"))
            .withColumn("dim", F.col("_dim.dim"))
            .withColumn("dim_value", F.col("_dim.dim_value"))
            .drop("_dim"))


def stack_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """One row per entity and metric, with the metric's value in `_score`."""
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("_score"))
                    for name, expr in metrics.items()])
    return (df.withColumn("_m", F.explode(arr))
            .withColumn("metric", F.col("_m.metric"))
            .withColumn("_score", F.col("_m._score"))
            .drop("_m"))


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                ties_share_rank: bool = False) -> DataFrame:
    """Add `rank` (1..) inside each group and keep rank <= k.

    With `ties_share_rank` equal scores share a rank and gaps follow, so a
    board may hold more than k rows at its edge.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    fn = F.rank() if ties_share_rank else F.row_number()
    return df.withColumn("rank", fn.over(window)).where(F.col("rank") <= k)


def top_boards(df: DataFrame, dims: Mapping[str, Column | None], k: int,
               metrics: Mapping[str, Column] | None = None, score: Column | None = None,
               tie_break: Sequence[str | Column] = (), groups: Sequence[str] = (),
               ties_share_rank: bool = False, where: Mapping[str, Column] | None = None) -> DataFrame:
    """Rank entities on every (dim, metric) board and keep the top k of each.

    `metrics` maps a metric name to its score (adds a `metric` column);
    otherwise `score` alone orders the board.  `tie_break` columns sort
    ascending after the score so each rank is deterministic; `groups` are
    extra board keys (for example a board letter); `where` restricts chosen
    boards to rows meeting a condition.
    """
    stacked = stack_dims(df, dims, where)
    part = list(groups) + ["dim", "dim_value"]
    if metrics:
        stacked = stack_metrics(stacked, metrics)
        part.append("metric")
    else:
        stacked = stacked.withColumn("_score", score)
    ties = [F.col(c).asc() if isinstance(c, str) else c for c in tie_break]
    order = [F.col("_score").desc()] + ([] if ties_share_rank else ties)
    return rank_within(stacked, part, order, k, ties_share_rank).drop("_score")
