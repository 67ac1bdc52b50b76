"""Creator master record maintenance and data-quality checks on snapshots
and comment events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.dates import latest_day
from snaprank.operators.merge import upsert_fields, upsert_rows
from snaprank.operators.rows import pick_row
from snaprank.plans.audience import first_arrivals
from snaprank.sources.tables import Tables

SNAPSHOT_FIELDS = ["nickname", "avatar", "likes_total", "following", "followers", "province", "city",
                   "label", "influence", "verified"]
PRIORITY_FIELDS = ["manual_label", "label1", "label2", "label3", "label4"]


def day_changes(creator_daily: DataFrame, day: str) -> DataFrame:
    """One snapshot per creator on `day`: largest followers (nulls last),
    then likes, then label."""
    rows = creator_daily.where(F.col("d") == day)
    order = ["followers", "likes_total", "label", *[c for c in SNAPSHOT_FIELDS
                                                    if c not in ("followers", "likes_total", "label")]]
    return pick_row(rows, ["creator_id"], order, SNAPSHOT_FIELDS)


def master_upsert(creators: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace snapshot fields of changed creators, insert new creators."""
    return upsert_rows(creators, changes, "creator_id", SNAPSHOT_FIELDS, PRIORITY_FIELDS)


def partial_upsert(creators: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge only supplied (non-null) snapshot fields into the master."""
    return upsert_fields(creators, changes, "creator_id", SNAPSHOT_FIELDS, PRIORITY_FIELDS)


def snapshot_key_check(creator_daily: DataFrame) -> DataFrame:
    """Repeated (day, creator) keys and rows missing required counters.

    Keys are counted alone first; whole rows are compared only where a key
    repeats.  Distinct rows per key come from a two-level aggregate (rows
    grouped by every column, then by key), so a key repeated millions of times
    is never gathered into one list.
    """
    cols = creator_daily.columns
    repeated = (creator_daily.groupBy(F.col("d").alias("_d"), F.col("creator_id").alias("_id")).count().where("count > 1"))
    same_key = F.col("d").eqNullSafe(F.col("_d")) & F.col("creator_id").eqNullSafe(F.col("_id"))
    per_row = creator_daily.join(repeated, same_key, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    dup = (per_row.groupBy("d", "creator_id")
           .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
           .where(F.col("rows") > 1)
           .select(F.lit("duplicate_key").alias("check"), "d", "creator_id", "rows", "distinct_rows"))
    missing = (creator_daily.where(F.col("followers").isNull() | F.col("likes_total").isNull())
               .groupBy("d", "creator_id").agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit("null_required").alias("check"), "d", "creator_id", "rows",
                       F.lit(None).cast("long").alias("distinct_rows")))
    return dup.unionByName(missing)


def orphan_comments(comments: DataFrame, videos: DataFrame, fans: DataFrame) -> DataFrame:
    """Comments whose video or commenter is unknown, or whose creator
    differs from the video's creator."""
    once = first_arrivals(comments.select("comment_id", "ingested_at", "created_at", "video_id", "creator_id", "commenter_id")
                          ).drop("ingested_at", "created_at")
    vids = videos.select("video_id", F.col("creator_id").alias("video_creator"), F.lit(True).alias("_v"))
    users = fans.select(F.col("user_id").alias("commenter_id"), F.lit(True).alias("_u"))
    joined = once.join(vids, "video_id", "left").join(users, "commenter_id", "left")
    known_video = F.col("_v").isNotNull()
    same_creator = F.coalesce(F.col("video_creator") == F.col("creator_id"), F.lit(False))
    checks = F.array(
        F.when(~known_video, F.lit("unknown_video")),
        F.when(F.col("_u").isNull(), F.lit("unknown_commenter")),
        F.when(known_video & ~same_creator, F.lit("creator_mismatch")))
    return (joined.select("*", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"))
            .select("check", "comment_id", "video_id", "creator_id", "commenter_id"))


# ---------------------------------------------------------------- jobs


def creator_master_upsert(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Creator master after replacing records with the snapshot of `day`."""
    t = Tables(spark, base_dir)
    day = day or latest_day(t.creator_daily, "d")
    return master_upsert(t.creators, day_changes(t.creator_daily, day))


def creator_partial_upsert(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Creator master after merging supplied fields of the snapshot of `day`."""
    t = Tables(spark, base_dir)
    day = day or latest_day(t.creator_daily, "d")
    return partial_upsert(t.creators, day_changes(t.creator_daily, day))


def creator_daily_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and required-value violations of the creator snapshot table."""
    return snapshot_key_check(Tables(spark, base_dir).creator_daily)


def comment_orphan_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments that refer to unknown videos or commenters."""
    t = Tables(spark, base_dir)
    return orphan_comments(t.video_comments, t.videos, t.fans)


# ------------------------------------------- equivalent SQL (DuckDB), for tests

_CHANGES = """
params AS (SELECT max(d) AS day FROM creator_daily),
changes AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY creator_id
        ORDER BY followers DESC NULLS LAST, likes_total DESC NULLS LAST, label DESC NULLS LAST,
                 nickname DESC NULLS LAST, avatar DESC NULLS LAST, following DESC NULLS LAST,
                 province DESC NULLS LAST, city DESC NULLS LAST, influence DESC NULLS LAST,
                 verified DESC NULLS LAST) AS rn
    FROM creator_daily c, params WHERE c.d = params.day)
  WHERE rn = 1)"""

CREATOR_MASTER_UPSERT_SQL = f"""
WITH {_CHANGES}
SELECT coalesce(ch.creator_id, m.creator_id) AS creator_id,
       {", ".join(f"CASE WHEN ch.creator_id IS NOT NULL THEN ch.{c} ELSE m.{c} END AS {c}" for c in SNAPSHOT_FIELDS)},
       {", ".join(f"m.{c}" for c in PRIORITY_FIELDS)}
FROM creators m FULL OUTER JOIN changes ch ON ch.creator_id = m.creator_id
"""

CREATOR_PARTIAL_UPSERT_SQL = f"""
WITH {_CHANGES}
SELECT coalesce(ch.creator_id, m.creator_id) AS creator_id,
       {", ".join(f"coalesce(ch.{c}, m.{c}) AS {c}" for c in SNAPSHOT_FIELDS)},
       {", ".join(f"m.{c}" for c in PRIORITY_FIELDS)}
FROM creators m FULL OUTER JOIN changes ch ON ch.creator_id = m.creator_id
"""

CREATOR_DAILY_KEY_CHECK_SQL = """
SELECT 'duplicate_key' AS "check", d, creator_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM creator_daily GROUP BY ALL)
GROUP BY d, creator_id HAVING sum(n) > 1
UNION ALL
SELECT 'null_required', d, creator_id, count(*), NULL
FROM creator_daily WHERE followers IS NULL OR likes_total IS NULL
GROUP BY d, creator_id
"""

COMMENT_ORPHAN_CHECK_SQL = """
WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at, created_at) AS rn
    FROM video_comments)
  WHERE rn = 1),
flags AS (
  SELECT o.comment_id, o.video_id, o.creator_id, o.commenter_id,
         v.video_id IS NOT NULL AS known_video, v.creator_id AS video_creator,
         f.user_id IS NOT NULL AS known_user
  FROM once o LEFT JOIN videos v ON v.video_id = o.video_id
  LEFT JOIN fans f ON f.user_id = o.commenter_id)
SELECT 'unknown_video' AS "check", comment_id, video_id, creator_id, commenter_id FROM flags WHERE NOT known_video
UNION ALL
SELECT 'unknown_commenter', comment_id, video_id, creator_id, commenter_id FROM flags WHERE NOT known_user
UNION ALL
SELECT 'creator_mismatch', comment_id, video_id, creator_id, commenter_id FROM flags
WHERE known_video AND (video_creator IS NULL OR creator_id IS NULL OR video_creator <> creator_id)
"""
