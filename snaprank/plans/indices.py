"""Influence indices with min-max scaling, recent-video averages and
creator label resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.functions.dates import latest_calendar_day
from snaprank.functions.scores import creator_index, video_index
from snaprank.functions.text import is_blank
from snaprank.operators.rows import mode_value
from snaprank.operators.scaling import min_max_scale
from snaprank.session import run_folder
from snaprank.sources.records import read_existing
from snaprank.sources.sinks import replace_partition
from snaprank.sources.tables import Tables

PRIORITY_LABELS = ["manual_label", "label1", "label2", "label3", "label4"]


def video_indices(videos: DataFrame, creators: DataFrame) -> DataFrame:
    """Engagement index per video and its scaled value over all videos."""
    likes = creators.select("creator_id", F.col("likes_total").alias("creator_likes"))
    scored = videos.join(likes, "creator_id", "left").select(
        "video_id", video_index(F.col("creator_likes"), F.col("likes"), F.col("comments"),
                                F.col("shares")).alias("index"))
    return min_max_scale(scored, "index")


def creator_indices(creators: DataFrame) -> DataFrame:
    """Influence index per creator and its scaled value over all creators."""
    scored = creators.select("creator_id", creator_index(F.col("followers"), F.col("likes_total")).alias("index"))
    return min_max_scale(scored, "index")


def day_indices(creator_daily: DataFrame, day: str) -> DataFrame:
    """Influence index of every creator seen on `day` and its scaled value over them."""
    rows = creator_daily.where(F.col("d") == day).select("creator_id", "followers", "likes_total").dropDuplicates(["creator_id"])
    return creator_indices(rows).select(F.lit(day).alias("d"), "creator_id", "index", "scaled")


def store_day_influence(creator_daily: DataFrame, scores: DataFrame, day: str, table: str) -> None:
    """Store the scaled index as `influence` in the rows of `day` of the snapshot
    table at `table`, which is partitioned by day.

    The rows are those that the table has, or else those of `creator_daily`.
    Their other columns and all other days stay as they are.
    """
    spark = creator_daily.sparkSession
    held = read_existing(spark, f"{table}/d={day}")
    rows = creator_daily.where(F.col("d") == day).drop("d") if held is None else held
    values = scores.select("creator_id", F.col("scaled").alias("_new"))
    filled = rows.join(values, "creator_id", "left").withColumn("influence", F.col("_new")).select(rows.columns)
    # A table that is read can't be replaced before its rows are safe elsewhere.
    replace_partition(filled if held is None else filled.checkpoint(), table, {"d": day})


def recent_video_index(videos: DataFrame, creators: DataFrame, n: int = 10) -> DataFrame:
    """Average engagement index of each creator's `n` newest videos.

    The per-creator limit runs as a partial limit before the shuffle, so a
    creator with a huge catalogue forwards at most `n` rows per task.
    """
    newest = Window.partitionBy("creator_id").orderBy(F.col("created_at").desc(), F.col("video_id").desc())
    top = (videos.where(F.col("creator_id").isNotNull())
           .select("creator_id", "video_id", "created_at", "likes", "comments", "shares")
           .withColumn("rn", F.row_number().over(newest)).where(F.col("rn") <= n))
    likes = creators.select("creator_id", F.col("likes_total").alias("creator_likes"))
    scored = top.join(likes, "creator_id", "left").withColumn(
        "index", video_index(F.col("creator_likes"), F.col("likes"), F.col("comments"), F.col("shares")))
    return scored.groupBy("creator_id").agg(
        F.count(F.lit(1)).cast("int").alias("videos_used"), F.avg("index").alias("avg_index"))


def resolve_labels(creators: DataFrame, videos: DataFrame) -> DataFrame:
    """Industry label per creator: the first non-blank priority label as
    stored, else the most common non-blank label of its videos."""
    first = F.coalesce(*[F.when(~is_blank(F.col(c)), F.struct(F.col(c).alias("label"), F.lit(c).alias("source")))
                         for c in PRIORITY_LABELS])
    chosen = creators.select("creator_id", first.alias("p"))
    video_labels = mode_value(videos.where(F.col("creator_id").isNotNull() & ~is_blank(F.col("label"))),
                              ["creator_id"], "label")
    joined = chosen.join(video_labels, "creator_id", "left")
    label = F.coalesce(F.col("p.label"), F.col("mode_value"))
    source = F.when(F.col("p").isNotNull(), F.col("p.source")).when(F.col("mode_value").isNotNull(), "videos")
    return joined.select("creator_id", label.alias("label"), source.alias("source")).where(
        F.col("label").isNotNull())


# ---------------------------------------------------------------- jobs


def video_influence_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: engagement index and its min-max scaled value."""
    t = Tables(spark, base_dir)
    return video_indices(t.videos, t.creators)


def creator_influence_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creator: influence index and its min-max scaled value."""
    return creator_indices(Tables(spark, base_dir).creators)


def creator_day_influence_index(spark: SparkSession, base_dir: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Influence index of all creators on `day` (default: the latest snapshots),
    also stored in that day of the snapshot table at `table`, by default a new one."""
    daily = Tables(spark, base_dir).creator_daily
    day = day or latest_calendar_day(daily, "d")
    scores = day_indices(daily, day)
    store_day_influence(daily, scores, day, table or run_folder(spark, "creator-daily"))
    return scores


def creator_recent_video_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creator: average index of its ten newest videos."""
    t = Tables(spark, base_dir)
    return recent_video_index(t.videos, t.creators)


def creator_label_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creator: resolved industry label and the column it came from."""
    t = Tables(spark, base_dir)
    return resolve_labels(t.creators, t.videos)


# ------------------------------------------- equivalent SQL (DuckDB), for tests
# Rounding to two decimals goes through the shortest decimal text of the
# double, the way Spark's `round` does, so .xx5 edges agree.


def _round2(expr: str) -> str:
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE"


_VIDEO_INDEX = _round2(
    "coalesce(c.likes_total, 0)::DOUBLE / 100 * 0.1 + coalesce(v.likes, 0)::DOUBLE / 10000 * 0.5"
    " + coalesce(v.comments, 0)::DOUBLE / 1000 * 0.2 + coalesce(v.shares, 0)::DOUBLE / 100 * 0.2")

VIDEO_INFLUENCE_INDEX_SQL = f"""
WITH s AS (
  SELECT v.video_id, {_VIDEO_INDEX} AS index
  FROM videos v LEFT JOIN creators c USING (creator_id)),
b AS (SELECT min(index) AS lo, max(index) AS hi FROM s)
SELECT video_id, index, CASE WHEN hi = lo THEN 0.5 ELSE (index - lo) / (hi - lo) END AS scaled FROM s, b
"""

CREATOR_INFLUENCE_INDEX_SQL = f"""
WITH s AS (
  SELECT creator_id,
         {_round2("coalesce(followers, 0)::DOUBLE + coalesce(likes_total, 0)::DOUBLE / 100000")} AS index
  FROM creators),
b AS (SELECT min(index) AS lo, max(index) AS hi FROM s)
SELECT creator_id, index, CASE WHEN hi = lo THEN 0.5 ELSE (index - lo) / (hi - lo) END AS scaled FROM s, b
"""

CREATOR_DAY_INFLUENCE_INDEX_SQL = f"""
WITH s AS (
  SELECT DISTINCT d, creator_id,
         {_round2("coalesce(followers, 0)::DOUBLE + coalesce(likes_total, 0)::DOUBLE / 100000")} AS index
  FROM creator_daily WHERE d = (SELECT max(d) FROM creator_daily)),
b AS (SELECT min(index) AS lo, max(index) AS hi FROM s)
SELECT d, creator_id, index, CASE WHEN hi = lo THEN 0.5 ELSE (index - lo) / (hi - lo) END AS scaled FROM s, b
"""

CREATOR_RECENT_VIDEO_INDEX_SQL = f"""
WITH top AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY creator_id ORDER BY created_at DESC, video_id DESC) AS rn
    FROM videos v WHERE creator_id IS NOT NULL)
  WHERE rn <= 10)
SELECT v.creator_id, count(*)::INTEGER AS videos_used, avg({_VIDEO_INDEX}) AS avg_index
FROM top v LEFT JOIN creators c USING (creator_id)
GROUP BY 1
"""


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '[\\s\\p{{Z}}]*'))"


CREATOR_LABEL_RESOLUTION_SQL = f"""
WITH pri AS (
  SELECT creator_id,
         CASE WHEN NOT {_blank("manual_label")} THEN manual_label
              WHEN NOT {_blank("label1")} THEN label1 WHEN NOT {_blank("label2")} THEN label2
              WHEN NOT {_blank("label3")} THEN label3 WHEN NOT {_blank("label4")} THEN label4 END AS label,
         CASE WHEN NOT {_blank("manual_label")} THEN 'manual_label'
              WHEN NOT {_blank("label1")} THEN 'label1' WHEN NOT {_blank("label2")} THEN 'label2'
              WHEN NOT {_blank("label3")} THEN 'label3' WHEN NOT {_blank("label4")} THEN 'label4' END AS source
  FROM creators),
counts AS (
  SELECT creator_id, label, count(*) AS n FROM videos
  WHERE creator_id IS NOT NULL AND NOT {_blank("label")} GROUP BY ALL),
modal AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY creator_id ORDER BY n DESC, label DESC) AS rn FROM counts)
  WHERE rn = 1)
SELECT p.creator_id, coalesce(p.label, m.label) AS label,
       CASE WHEN p.label IS NOT NULL THEN p.source WHEN m.label IS NOT NULL THEN 'videos' END AS source
FROM pri p LEFT JOIN modal m USING (creator_id)
WHERE coalesce(p.label, m.label) IS NOT NULL
"""
