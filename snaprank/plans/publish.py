"""Writing job results into the platform's record tables.

Profiles, indices, labels and totals update some columns of the creator,
video or product record (other columns stay) and, for several jobs, also
add a dated snapshot row.  Long-form profiles are first turned into one
row per entity with one column group per facet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.records import publish_records, publish_with_snapshot

CREATOR_FACETS = ["province", "city", "constellation", "gender", "age"]
VIDEO_FACETS = ["province", "city", "age"]


def wide_profile(profile: DataFrame, key: str, facets: Sequence[str]) -> DataFrame:
    """One row per entity: `<facet>_distribution`, `<facet>_mode` and
    `<facet>_mode_count` for each facet (null where the facet is empty)."""
    cols = []
    for facet in facets:
        hit = F.col("facet") == facet
        cols += [F.max(F.when(hit, F.col("distribution"))).alias(f"{facet}_distribution"),
                 F.max(F.when(hit, F.col("mode_value"))).alias(f"{facet}_mode"),
                 F.max(F.when(hit, F.col("mode_count"))).alias(f"{facet}_mode_count")]
    return profile.groupBy(key).agg(*cols)


def store(spark: SparkSession, updates: DataFrame, key: str, record_path: str, day: str,
          snapshot_path: str | None = None) -> DataFrame:
    """Merge `updates` into the record table as version `day`; with
    `snapshot_path`, also write them as that day's snapshot rows."""
    if snapshot_path:
        return publish_with_snapshot(spark, updates, key, record_path, snapshot_path, day)
    return publish_records(spark, updates, key, record_path, day)
