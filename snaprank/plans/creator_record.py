"""One search record per creator, fed by several jobs.

Every job keeps its results in a part of the record of its own, so jobs may store
at the same time, in any order and again, and none can touch another's columns.
The parts meet when the record is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.plans import audience, indices
from snaprank.plans.publish import CREATOR_FACETS, wide_profile
from snaprank.session import run_folder
from snaprank.sources.records import read_parts, store_part

DEFAULT_DAY = "20240330"


def label_part(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return indices.creator_label_resolution(spark, base_dir).select("creator_id", "label")


def influence_part(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return indices.creator_influence_index(spark, base_dir).select("creator_id", F.col("scaled").alias("influence"))


def engagement_part(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return audience.creator_engagement_totals(spark, base_dir).select(
        "creator_id", "comments_total", "shares_total", F.col("likes_total").alias("video_likes_total"))


def audience_part(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    profile = wide_profile(audience.creator_audience_profile(spark, base_dir, day), "creator_id", CREATOR_FACETS)
    return profile.select("creator_id", *(F.col(f"{facet}_mode").alias(f"top_{facet}") for facet in CREATOR_FACETS))


def hours_part(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return audience.audience_active_hours(spark, base_dir).select("creator_id", "hour_distribution", "weekday_distribution")


PARTS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "label": label_part, "influence": influence_part, "engagement": engagement_part, "audience": audience_part,
    "hours": hours_part}
COLUMNS = {
    "label": "label string", "influence": "influence double",
    "engagement": "comments_total long, shares_total long, video_likes_total long",
    "audience": ", ".join(f"top_{facet} string" for facet in CREATOR_FACETS),
    "hours": "hour_distribution string, weekday_distribution string"}


def creator_record_refresh(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, store: str | None = None) -> DataFrame:
    """Run all jobs for `day`, store their parts in the record at `store` (by default
    a new one) and return the day's snapshot of it, one row per creator."""
    store = store or run_folder(spark, "creator-record")
    for name, job in PARTS.items():
        store_part(job(spark, base_dir, day), "creator_id", store, name, day)
    return creator_snapshot(spark, store, day)


def creator_snapshot(spark: SparkSession, store: str, day: str) -> DataFrame:
    """What the jobs found on `day`: one row per creator that any of them has."""
    found = read_parts(spark, "creator_id", store, COLUMNS, day, latest=False)
    return found.select("creator_id", F.lit(day).alias("d"), *found.columns[1:])


def creator_record(spark: SparkSession, store: str, day: str) -> DataFrame:
    """The latest values of every creator up to `day`, whichever day each job last had it."""
    return read_parts(spark, "creator_id", store, COLUMNS, day, latest=True)
