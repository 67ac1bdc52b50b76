"""Validity periods of each creator's label, place and verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.functions.dates import is_valid_day, latest_calendar_day
from snaprank.functions.text import is_blank
from snaprank.session import run_folder
from snaprank.sources.records import VERSION_COL, read_existing, read_version, versions
from snaprank.sources.sinks import replace_partition
from snaprank.sources.tables import Tables

TEXTS = ["label", "province", "city"]
VALUES = [*TEXTS, "verified"]


def observations(creator_daily: DataFrame) -> DataFrame:
    """One row per creator and day, unknown values null."""
    known = {c: F.when(~is_blank(F.col(c)) & (F.col(c) != "null"), F.col(c)) for c in TEXTS}
    return (creator_daily.where(is_valid_day(F.col("d"))).select("creator_id", "d", *VALUES).withColumns(known)
            .dropDuplicates(["creator_id", "d"]).withColumn("observed_days", F.lit(1).cast("long")))


def periods(seen: DataFrame) -> DataFrame:
    """Periods in which a creator's four values stay the same.

    `seen` has days with the values observed, each standing for `observed_days`.
    A null leaves the last known value in force.
    """
    by_day = Window.partitionBy("creator_id").orderBy("d")
    filled = seen.withColumns({c: F.last(c, ignorenulls=True).over(by_day) for c in VALUES})
    values = F.struct(*VALUES)
    # The first day has none before it, so it starts a period even when all is unknown.
    starts = (F.row_number().over(by_day) == 1) | ~values.eqNullSafe(F.lag(values).over(by_day))
    numbered = filled.withColumn("starts", starts).withColumn("period", F.count_if("starts").over(by_day))
    found = numbered.groupBy("creator_id", "period").agg(
        F.min("d").alias("valid_from"), *(F.first(c).alias(c) for c in VALUES), F.sum("observed_days").alias("observed_days"))
    after = F.lead("valid_from").over(Window.partitionBy("creator_id").orderBy("valid_from"))
    until = F.date_format(F.date_sub(F.to_date(after, "yyyyMMdd"), 1), "yyyyMMdd")
    return found.select("creator_id", "valid_from", until.alias("valid_to"), *VALUES, "observed_days")


def extend_history(creator_daily: DataFrame, store: str, day: str) -> None:
    """Bring the history at `store` up to `day`, days in ascending order.

    Each load keeps the periods that it closed and, apart, those still open.  The
    next one reads the open ones, each as one observation, and the days since;
    closed periods are never touched.  A day already covered changes nothing.
    """
    spark = creator_daily.sparkSession
    loaded = versions(spark, f"{store}/open")
    if loaded and loaded[-1] >= day:
        return
    seen = observations(creator_daily.where(F.col("d") <= day))
    if loaded:
        held = read_version(spark, f"{store}/open", loaded[-1]).drop("valid_to").withColumnRenamed("valid_from", "d")
        seen = seen.where(F.col("d") > loaded[-1]).unionByName(held)
    found = periods(seen).checkpoint()
    # The open periods come last: without them the load counts as not done.
    replace_partition(found.where(F.col("valid_to").isNotNull()), f"{store}/closed", {VERSION_COL: day})
    replace_partition(found.where(F.col("valid_to").isNull()), f"{store}/open", {VERSION_COL: day})


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All periods up to the last day loaded."""
    last = versions(spark, f"{store}/open")[-1]
    closed = read_existing(spark, f"{store}/closed").where(F.col(VERSION_COL) <= last).drop(VERSION_COL)
    return closed.unionByName(read_version(spark, f"{store}/open", last))


def creator_attribute_history(spark: SparkSession, base_dir: str, day: str | None = None, store: str | None = None) -> DataFrame:
    """Extend the history at `store` (by default a new one) up to `day` (by default
    the latest snapshots) and return it."""
    daily = Tables(spark, base_dir).creator_daily
    store = store or run_folder(spark, "creator-history")
    extend_history(daily, store, day or latest_calendar_day(daily, "d"))
    return read_history(spark, store)


CREATOR_ATTRIBUTE_HISTORY_SQL = r"""
WITH seen AS (
  SELECT DISTINCT creator_id, d, verified,
         CASE WHEN NOT regexp_full_match(label, '\s*') AND label <> 'null' THEN label END AS label,
         CASE WHEN NOT regexp_full_match(province, '\s*') AND province <> 'null' THEN province END AS province,
         CASE WHEN NOT regexp_full_match(city, '\s*') AND city <> 'null' THEN city END AS city
  FROM creator_daily WHERE regexp_full_match(d, '[0-9]{8}') AND try_strptime(d, '%Y%m%d') IS NOT NULL),
filled AS (
  SELECT creator_id, d, last_value(label IGNORE NULLS) OVER w AS label, last_value(province IGNORE NULLS) OVER w AS province,
         last_value(city IGNORE NULLS) OVER w AS city, last_value(verified IGNORE NULLS) OVER w AS verified
  FROM seen WINDOW w AS (PARTITION BY creator_id ORDER BY d)),
marked AS (
  SELECT *, (row_number() OVER w = 1 OR label IS DISTINCT FROM lag(label) OVER w
             OR province IS DISTINCT FROM lag(province) OVER w OR city IS DISTINCT FROM lag(city) OVER w
             OR verified IS DISTINCT FROM lag(verified) OVER w)::INTEGER AS starts
  FROM filled WINDOW w AS (PARTITION BY creator_id ORDER BY d)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY creator_id ORDER BY d) AS period FROM marked),
found AS (
  SELECT creator_id, min(d) AS valid_from, label, province, city, verified, count(*) AS observed_days
  FROM numbered GROUP BY creator_id, period, label, province, city, verified)
SELECT creator_id, valid_from,
       strftime(strptime(lead(valid_from) OVER (PARTITION BY creator_id ORDER BY valid_from), '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS valid_to,
       label, province, city, verified, observed_days
FROM found
"""
