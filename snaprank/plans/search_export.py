"""Nightly export of analysis results to the search indexes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.plans import audience, indices
from snaprank.plans.creator_record import DEFAULT_DAY, creator_record_refresh
from snaprank.plans.publish import CREATOR_FACETS, VIDEO_FACETS, wide_profile
from snaprank.session import run_folder
from snaprank.sources.bulk_files import read_bulk, write_bulk

FIELDS = {"label": "string", "influence": "double", "comments_total": "bigint", "shares_total": "bigint",
          "top_province": "string", "top_city": "string", "top_constellation": "string", "top_gender": "string",
          "top_age": "string", "creators_30d": "bigint", "videos_30d": "bigint"}


def creator_fields(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    """What the search record of each creator holds."""
    return creator_record_refresh(spark, base_dir, day).select(
        "creator_id", "label", "influence", "comments_total", "shares_total", *(f"top_{facet}" for facet in CREATOR_FACETS))


def video_fields(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    """Influence and most common audience of each video."""
    profile = wide_profile(audience.video_audience_profile(spark, base_dir, day), "video_id", VIDEO_FACETS)
    parts = [indices.video_influence_index(spark, base_dir).select("video_id", F.col("scaled").alias("influence")),
             profile.select("video_id", *(F.col(f"{facet}_mode").alias(f"top_{facet}") for facet in VIDEO_FACETS)),
             audience.video_audience_gender(spark, base_dir).select("video_id", F.col("mode_value").alias("top_gender"))]
    return reduce(lambda a, b: a.join(b, "video_id", "full"), parts)


def product_fields(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    """How many creators and videos promoted each product of late."""
    return audience.product_reach(spark, base_dir, day).select("product_id", "creators_30d", "videos_30d")


INDEXES = {"creators": creator_fields, "videos": video_fields, "products": product_fields}


def documents(index_name: str, records: DataFrame) -> DataFrame:
    """Records, whose first column is their id, as documents of an index."""
    key, *found = records.columns
    fields = F.struct(*((F.col(c) if c in found else F.lit(None)).cast(kind).alias(c) for c, kind in FIELDS.items()))
    return records.select(F.lit(index_name).alias("index_name"), F.col(key).cast("string").alias("id"), fields.alias("fields"))


def export(found: Sequence[DataFrame], path: str, day: str) -> DataFrame:
    """Publish the documents of all indexes as one export and read them back."""
    whole = reduce(DataFrame.unionByName, found)
    write_bulk(whole, path, day)
    return read_bulk(whole.sparkSession, path, day, ", ".join(f"{c}: {kind}" for c, kind in FIELDS.items()))


def search_index_export(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, path: str | None = None) -> DataFrame:
    """Export creators, videos and products as of `day` to `path` (by default a new folder)."""
    found = [documents(name, job(spark, base_dir, day)) for name, job in INDEXES.items()]
    return export(found, path or run_folder(spark, "search-export"), day)
