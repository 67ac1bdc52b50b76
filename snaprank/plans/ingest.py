"""Loading raw snapshots and events into clean day-partitioned tables.

Each loader splits its input into kept rows (cleaned, defaults applied,
exact repeats counted once) and rejected rows with a reason.  Writers
replace only the day partitions present in the batch, so re-running a day
gives the same table and other days stay untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.dates import is_valid_day
from snaprank.functions.text import is_blank, list_pieces
from snaprank.sources.sinks import replace_partition, write_partitions
from snaprank.sources.tables import SCHEMAS, Tables


def _reason(*rules: tuple[Column, str]) -> Column:
    """First failing rule's name, null when the row passes."""
    expr = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reject_reason", reason)
    kept = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return kept, rejected


def _declared(df: DataFrame, table: str) -> DataFrame:
    """Columns in the declared order and types of `table`."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def _null_words(col: str, words: tuple[str, ...]) -> Column:
    c = F.col(col)
    return F.when(c.isin(*words), F.lit(None).cast("string")).otherwise(c).alias(col)


def clean_creator_daily(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) creator snapshots."""
    df = _declared(raw, "creator_daily")
    reason = _reason((F.col("creator_id").isNull(), "null_creator_id"),
                     (~F.coalesce(is_valid_day(F.col("d")), F.lit(False)), "bad_day"))
    kept, rejected = _split(df, reason)
    fixes = {c: _null_words(c, ("", "null")) for c in ("province", "city", "label")}
    fixes.update({c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("likes_total", "followers")})
    fixes["verified"] = F.coalesce(F.col("verified"), F.lit(0)).cast("int").alias("verified")
    kept = kept.select(*[fixes.get(c, F.col(c)) for c in kept.columns]).distinct()
    return kept, rejected


PRODUCT_TEXT = ("category", "platform", "top_province", "top_city", "top_age")


def clean_product_daily(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) product snapshots; the -1 sentinel rejects a row."""
    df = _declared(raw, "product_daily")
    reason = _reason((is_blank(F.col("product_id")), "blank_product_id"),
                     (~F.coalesce(is_valid_day(F.col("d")), F.lit(False)), "bad_day"),
                     (F.coalesce(F.col("sales") == -1, F.lit(False)), "sentinel_sales"),
                     (F.coalesce(F.col("views") == -1, F.lit(False)), "sentinel_views"))
    kept, rejected = _split(df, reason)
    fixes = {c: _null_words(c, ("",)) for c in PRODUCT_TEXT}
    fixes.update({c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("sales", "views")})
    kept = kept.select(*[fixes.get(c, F.col(c)) for c in kept.columns]).distinct()
    return kept, rejected


def clean_video_daily(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) video like counts with product lists as arrays."""
    df = _declared(raw, "video_daily")
    reason = _reason((F.col("video_id").isNull(), "null_video_id"),
                     (~F.coalesce(is_valid_day(F.col("dt")), F.lit(False)), "bad_day"),
                     (F.col("likes").isNull(), "null_likes"))
    kept, rejected = _split(df, reason)
    kept = kept.select("dt", "video_id", list_pieces(F.col("product_list")).alias("products"), "likes").distinct()
    return kept, rejected


def follow_pairs(follows: DataFrame) -> DataFrame:
    """Current follower set: one row per (creator, follower) pair."""
    return follows.groupBy("creator_id", "follower_id").agg(
        F.min("followed_at").alias("first_followed_at"),
        F.max("followed_at").alias("last_followed_at"),
        F.count(F.lit(1)).alias("events"))


def follow_pair_days(follows: DataFrame) -> DataFrame:
    """Per-day pair summaries: the stored form of the pair table, which
    `merge_follow_pairs` rolls up into the current pair set."""
    return (follows.withColumn("day", F.to_date("followed_at"))
            .groupBy("day", "creator_id", "follower_id").agg(
                F.min("followed_at").alias("first_followed_at"),
                F.max("followed_at").alias("last_followed_at"),
                F.count(F.lit(1)).alias("events")))


def merge_follow_pairs(pair_days: DataFrame) -> DataFrame:
    """Roll stored per-day pair summaries up into one row per pair."""
    return pair_days.groupBy("creator_id", "follower_id").agg(
        F.min("first_followed_at").alias("first_followed_at"),
        F.max("last_followed_at").alias("last_followed_at"),
        F.sum("events").cast("long").alias("events"))


# ---------------------------------------------------------------- jobs


def creator_daily_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean creator snapshots (the kept rows)."""
    return clean_creator_daily(Tables(spark, base_dir).creator_daily)[0]


def product_daily_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean product snapshots (the kept rows)."""
    return clean_product_daily(Tables(spark, base_dir).product_daily)[0]


def video_daily_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean video like counts (the kept rows)."""
    return clean_video_daily(Tables(spark, base_dir).video_daily)[0]


def follows_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current follower pairs from all follow events."""
    return follow_pairs(Tables(spark, base_dir).follows)


def load_day_partitioned(kept: DataFrame, rejected: DataFrame, table_path: str,
                         quarantine_path: str, day_col: str, load: str) -> None:
    """Write kept rows by day (replacing only the loaded days) and rejected rows,
    with their reason, to the quarantine table, where they replace those of an
    earlier run of the same `load`."""
    write_partitions(kept, table_path, [day_col])
    replace_partition(rejected, quarantine_path, {"load": load})


def load_follow_events(follows: DataFrame, pair_days_path: str, load: str) -> None:
    """Store a batch of follow events as per-day pair summaries.

    They replace only what an earlier run of the same `load` stored, so a late
    event joins those of its day, and a rerun counts nothing twice.
    """
    replace_partition(follow_pair_days(follows), pair_days_path, {"load": load})


# ------------------------------------------- equivalent SQL (DuckDB), for tests

_VALID_DAY = "(regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL)"

CREATOR_DAILY_INGEST_SQL = f"""
SELECT DISTINCT d, creator_id, nickname, avatar, coalesce(likes_total, 0) AS likes_total, following,
       coalesce(followers, 0) AS followers,
       CASE WHEN province IN ('', 'null') THEN NULL ELSE province END AS province,
       CASE WHEN city IN ('', 'null') THEN NULL ELSE city END AS city,
       CASE WHEN label IN ('', 'null') THEN NULL ELSE label END AS label,
       influence, coalesce(verified, 0) AS verified
FROM creator_daily
WHERE creator_id IS NOT NULL AND {_VALID_DAY.format(c="d")}
"""

PRODUCT_DAILY_INGEST_SQL = f"""
SELECT DISTINCT d, product_id, coalesce(sales, 0) AS sales, coalesce(views, 0) AS views,
       nullif(category, '') AS category, nullif(platform, '') AS platform,
       nullif(top_province, '') AS top_province, nullif(top_city, '') AS top_city,
       nullif(top_age, '') AS top_age
FROM product_daily
WHERE product_id IS NOT NULL AND NOT regexp_full_match(product_id, '[\\s\\p{{Z}}]*')
  AND {_VALID_DAY.format(c="d")}
  AND (sales IS NULL OR sales <> -1) AND (views IS NULL OR views <> -1)
"""

VIDEO_DAILY_INGEST_SQL = f"""
SELECT DISTINCT dt, video_id,
       list_filter(list_transform(string_split(coalesce(product_list, ''), ','),
                                  lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                   lambda x: x <> '') AS products,
       likes
FROM video_daily
WHERE video_id IS NOT NULL AND likes IS NOT NULL AND {_VALID_DAY.format(c="dt")}
"""

FOLLOWS_INGEST_SQL = """
SELECT creator_id, follower_id, min(followed_at) AS first_followed_at,
       max(followed_at) AS last_followed_at, count(*) AS events
FROM follows GROUP BY 1, 2
"""
