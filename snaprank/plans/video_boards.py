"""Boards of product-promoting videos: daily gain, "today" totals, weekly.

A video's value on a day is its largest like count among that day's rows,
with the product list of that row; days whose list holds no product are
not counted.  Boards: 'AB' over all videos, 'B' per video label and 'A' per
promotion category (both from the video master).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.dates import add_days, latest_day, week_range
from snaprank.functions.text import list_pieces, non_empty
from snaprank.operators.boards import top_boards
from snaprank.sources.tables import Tables

VIDEO_BOARD_DEPTH = 1500

BOARD_COLUMNS = ["board", "d", "dim", "dim_value", "rank", "video_id", "likes_gain", "likes"]

_BOARD_OF_DIM = {"all": "AB", "label": "B", "category": "A"}


def _has_product(product_list) -> F.Column:
    return F.size(list_pieces(product_list)) > 0


def day_likes(video_daily: DataFrame, days: list[str]) -> DataFrame:
    """Per video, likes on each of `days` (`likes<i>`), null where the video
    has no counted value that day."""
    rows = video_daily.where(F.col("dt").isin(*days) & F.col("likes").isNotNull())
    picked = rows.groupBy("video_id").agg(*[
        F.max(F.when(F.col("dt") == day, F.struct("likes", "product_list"))).alias(f"r{i}")
        for i, day in enumerate(days)])
    cols = [F.when(_has_product(F.col(f"r{i}.product_list")), F.col(f"r{i}.likes")).alias(f"likes{i}")
            for i in range(len(days))]
    return picked.select("video_id", *cols)


def _with_master(df: DataFrame, videos: DataFrame, how: str = "left") -> DataFrame:
    master = videos.select("video_id", F.col("label").alias("video_label"), "promo_category")
    return df.join(master, "video_id", how)


def _dims(names: list[str]) -> dict:
    exprs = {"all": None,
             "label": F.when(non_empty(F.col("video_label")), F.col("video_label")),
             "category": F.when(non_empty(F.col("promo_category")), F.col("promo_category"))}
    return {n: exprs[n] for n in names}


def _board_letter() -> F.Column:
    expr = F.lit(None).cast("string")
    for dim, board in _BOARD_OF_DIM.items():
        expr = F.when(F.col("dim") == dim, F.lit(board)).otherwise(expr)
    return expr


def _finish(ranked: DataFrame, day: str) -> DataFrame:
    return ranked.select(_board_letter().alias("board"), F.lit(day).alias("d"), *BOARD_COLUMNS[2:])


def gain_rows(video_daily: DataFrame, videos: DataFrame, day: str) -> DataFrame:
    both = day_likes(video_daily, [day, add_days(day, -1)])
    gains = both.where(F.col("likes0").isNotNull() & F.col("likes1").isNotNull()).select(
        "video_id", (F.col("likes0") - F.col("likes1")).alias("likes_gain"), F.col("likes0").alias("likes"))
    return _with_master(gains, videos)


def day_board(video_daily: DataFrame, videos: DataFrame, day: str, k: int = VIDEO_BOARD_DEPTH) -> DataFrame:
    ranked = top_boards(gain_rows(video_daily, videos, day), _dims(["all", "label", "category"]), k,
                        score=F.col("likes_gain"), tie_break=["video_id"])
    return _finish(ranked, day)


def today_board(video_daily: DataFrame, videos: DataFrame, day: str, k: int = VIDEO_BOARD_DEPTH) -> DataFrame:
    both = day_likes(video_daily, [day, add_days(day, -1)])
    today = _with_master(both.where(F.col("likes0").isNotNull()).select(
        "video_id", (F.col("likes0") - F.col("likes1")).alias("likes_gain"), F.col("likes0").alias("likes")),
        videos)
    totals = top_boards(today, _dims(["all", "category"]), k, score=F.col("likes"), tie_break=["video_id"])
    gains = top_boards(gain_rows(video_daily, videos, day), _dims(["label"]), k,
                       score=F.col("likes_gain"), tie_break=["video_id"])
    return _finish(totals, day).unionByName(_finish(gains, day))


def week_board(video_daily: DataFrame, videos: DataFrame, day: str, k: int = VIDEO_BOARD_DEPTH) -> DataFrame:
    first, last = week_range(day)
    rows = video_daily.where(F.col("dt").between(first, last) & F.col("likes").isNotNull()
                             & _has_product(F.col("product_list")))
    versions = rows.groupBy("video_id", "product_list").agg(
        (F.max("likes") - F.min("likes")).alias("likes_gain"), F.max("likes").alias("likes"))
    ranked = top_boards(_with_master(versions, videos, "inner"), _dims(["label", "category"]), k,
                        score=F.col("likes_gain"), tie_break=["video_id", "product_list"])
    return ranked.select(_board_letter().alias("board"), F.lit(day).alias("d"), *BOARD_COLUMNS[2:],
                         "product_list")


# ---------------------------------------------------------------- jobs


def _day(t: Tables, day: str | None) -> str:
    return day or latest_day(t.video_daily, "dt")


def video_product_day_board(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Daily product-video boards by one-day likes gain."""
    t = Tables(spark, base_dir)
    return day_board(t.video_daily, t.videos, _day(t, day))


def video_product_today_board(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Daily product-video boards by total likes, plus the per-label gain board."""
    t = Tables(spark, base_dir)
    return today_board(t.video_daily, t.videos, _day(t, day))


def video_product_week_board(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Weekly product-video boards by likes growth per label and category."""
    t = Tables(spark, base_dir)
    return week_board(t.video_daily, t.videos, _day(t, day))


# ------------------------------------------- equivalent SQL (DuckDB), for tests

_VIDEO_DAY = """
params AS (
  SELECT max(dt) AS day, strftime(strptime(max(dt), '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS prev
  FROM video_daily),
picked AS (
  SELECT * FROM (
    SELECT dt, video_id, likes, product_list,
           row_number() OVER (PARTITION BY dt, video_id ORDER BY likes DESC, product_list DESC NULLS LAST) AS rn
    FROM video_daily WHERE likes IS NOT NULL)
  WHERE rn = 1 AND len(list_filter(
      string_split(coalesce(product_list, ''), ','),
      lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g') <> '')) > 0),
cur AS (SELECT p.* FROM picked p, params WHERE p.dt = params.day),
prv AS (SELECT p.* FROM picked p, params WHERE p.dt = params.prev),
master AS (SELECT video_id, label AS video_label, promo_category FROM videos)"""

VIDEO_PRODUCT_DAY_BOARD_SQL = f"""
WITH {_VIDEO_DAY},
gains AS (
  SELECT c.video_id, c.likes - p.likes AS likes_gain, c.likes AS likes, m.video_label, m.promo_category
  FROM cur c JOIN prv p USING (video_id) LEFT JOIN master m USING (video_id)),
stacked AS (
  SELECT 'AB' AS board, 'all' AS dim, NULL::VARCHAR AS dim_value, * FROM gains
  UNION ALL SELECT 'B', 'label', video_label, * FROM gains WHERE video_label <> ''
  UNION ALL SELECT 'A', 'category', promo_category, * FROM gains WHERE promo_category <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dim, dim_value ORDER BY likes_gain DESC, video_id) AS rank
  FROM stacked)
SELECT board, (SELECT day FROM params) AS d, dim, dim_value, rank::INTEGER AS rank, video_id, likes_gain, likes
FROM ranked WHERE rank <= 1500
"""

VIDEO_PRODUCT_TODAY_BOARD_SQL = f"""
WITH {_VIDEO_DAY},
today AS (
  SELECT c.video_id, c.likes - p.likes AS likes_gain, c.likes AS likes, m.video_label, m.promo_category
  FROM cur c LEFT JOIN prv p USING (video_id) LEFT JOIN master m USING (video_id)),
gains AS (SELECT * FROM today WHERE likes_gain IS NOT NULL),
stacked AS (
  SELECT 'AB' AS board, 'all' AS dim, NULL::VARCHAR AS dim_value, likes AS score, * FROM today
  UNION ALL SELECT 'A', 'category', promo_category, likes, * FROM today WHERE promo_category <> ''
  UNION ALL SELECT 'B', 'label', video_label, likes_gain, * FROM gains WHERE video_label <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dim, dim_value ORDER BY score DESC, video_id) AS rank
  FROM stacked)
SELECT board, (SELECT day FROM params) AS d, dim, dim_value, rank::INTEGER AS rank, video_id, likes_gain, likes
FROM ranked WHERE rank <= 1500
"""

VIDEO_PRODUCT_WEEK_BOARD_SQL = """
WITH params AS (
  SELECT max(dt) AS last, strftime(strptime(max(dt), '%Y%m%d') - INTERVAL 6 DAY, '%Y%m%d') AS first
  FROM video_daily),
versions AS (
  SELECT video_id, product_list, max(likes) - min(likes) AS likes_gain, max(likes) AS likes
  FROM video_daily, params
  WHERE dt BETWEEN params.first AND params.last AND likes IS NOT NULL
    AND len(list_filter(string_split(coalesce(product_list, ''), ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g') <> '')) > 0
  GROUP BY 1, 2),
joined AS (
  SELECT v.*, m.label AS video_label, m.promo_category FROM versions v JOIN videos m USING (video_id)),
stacked AS (
  SELECT 'B' AS board, 'label' AS dim, video_label AS dim_value, * FROM joined WHERE video_label <> ''
  UNION ALL SELECT 'A', 'category', promo_category, * FROM joined WHERE promo_category <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dim, dim_value
                               ORDER BY likes_gain DESC, video_id, product_list) AS rank
  FROM stacked)
SELECT board, (SELECT last FROM params) AS d, dim, dim_value, rank::INTEGER AS rank, video_id,
       likes_gain, likes, product_list
FROM ranked WHERE rank <= 1500
"""
