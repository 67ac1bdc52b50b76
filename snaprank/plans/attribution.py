"""Crediting product sales to the creators whose videos promote them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.dates import latest_calendar_day, week_range
from snaprank.plans.reshape import explode_products
from snaprank.sources.tables import Tables


def growth(rows: DataFrame, key: str, day: str, value: str, first: str, last: str, known: Column) -> DataFrame:
    """Per key, `value` on its latest day from `first` to `last` minus that on its
    earliest, over rows where it is known; only growth is kept."""
    gain = F.max_by(value, day) - F.min_by(value, day)
    seen = rows.where(F.col(day).between(first, last) & known)
    return seen.groupBy(key).agg(gain.alias("gain")).where(F.col("gain") > 0)


def attribute_sales(product_daily: DataFrame, video_daily: DataFrame, videos: DataFrame, day: str) -> DataFrame:
    """Sales growth of each product in the week up to `day`, divided among creators
    by the likes that their videos of the product gained.

    A product none of whose videos gained likes keeps its growth in a row without
    a creator.  Videos without likes take no part, so only the others are unfolded
    into products.
    """
    first, last = week_range(day)
    sales = growth(product_daily, "product_id", "d", "sales", first, last, F.col("sales") != -1)
    likes = growth(video_daily, "video_id", "dt", "likes", first, last, F.col("likes").isNotNull())
    liked = videos.select("video_id", "creator_id", "product_list").join(likes, "video_id")
    # Products and creators meet after the unfolding; a video counts once for a product.
    promoted = explode_products(liked).select("video_id", "product_id").distinct()
    shares = (promoted.join(liked.select("video_id", "creator_id", "gain"), "video_id")
              .groupBy("product_id", "creator_id").agg(F.sum("gain").alias("likes_gain")))
    totals = shares.groupBy("product_id").agg(F.sum("likes_gain").alias("total"))
    credited = sales.join(totals, "product_id", "left").join(shares, "product_id", "left")
    part = F.col("gain") * (F.col("likes_gain") / F.col("total"))
    return credited.select("product_id", "creator_id", F.coalesce("likes_gain", F.lit(0)).alias("likes_gain"),
                           F.coalesce(part, F.col("gain").cast("double")).alias("credited_sales"))


def creator_sales_attribution(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Credited sales per product and creator in the week up to `day` (by default the
    latest product snapshots)."""
    t = Tables(spark, base_dir)
    return attribute_sales(t.product_daily, t.video_daily, t.videos, day or latest_calendar_day(t.product_daily, "d"))


CREATOR_SALES_ATTRIBUTION_SQL = r"""
WITH last_day AS (
  SELECT max(strptime(d, '%Y%m%d')) AS e FROM product_daily
  WHERE regexp_full_match(d, '[0-9]{8}') AND try_strptime(d, '%Y%m%d') IS NOT NULL),
span AS (SELECT strftime(e - INTERVAL 6 DAY, '%Y%m%d') AS a, strftime(e, '%Y%m%d') AS b FROM last_day),
sales AS (
  SELECT product_id, arg_max(sales, d) - arg_min(sales, d) AS gain FROM product_daily, span
  WHERE d BETWEEN a AND b AND sales IS NOT NULL AND sales <> -1 GROUP BY 1),
likes AS (
  SELECT video_id, arg_max(likes, dt) - arg_min(likes, dt) AS likes_gain FROM video_daily, span
  WHERE dt BETWEEN a AND b AND likes IS NOT NULL GROUP BY 1),
promoted AS (
  SELECT DISTINCT video_id, creator_id, trim(p) AS product_id
  FROM (SELECT video_id, creator_id, unnest(string_split(product_list, ',')) AS p FROM videos) WHERE trim(p) <> ''),
shares AS (
  SELECT product_id, creator_id, sum(likes_gain)::BIGINT AS likes_gain
  FROM promoted JOIN likes USING (video_id) WHERE likes_gain > 0 GROUP BY 1, 2)
SELECT s.product_id, creator_id, coalesce(likes_gain, 0) AS likes_gain,
       coalesce(gain * (likes_gain / sum(likes_gain) OVER (PARTITION BY s.product_id)), gain)::DOUBLE AS credited_sales
FROM sales s LEFT JOIN shares USING (product_id) WHERE gain > 0
"""
