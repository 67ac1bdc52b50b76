"""Stored record tables keyed by id, with dated snapshot rows.

A record table is partitioned by `version` (for example the run day).  A
write merges its columns into that version, or into the newest older one if
it is the day's first, and replaces only that partition.  Jobs of one day may
thus run in any order and again: each changes its own columns only, and older
versions stay available.

Updates are merged column by column: an update names the key and the
columns it supplies; other stored columns keep their values, and new keys
are inserted.  Dated snapshots go to a table partitioned by day and merge in
the same way within their day.

Where several jobs write at the same moment, each keeps a part of the record of
its own (`store_part`), and `read_parts` joins them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from snaprank.sources.sinks import replace_partition

VERSION_COL = "version"


def versions(spark: SparkSession, path: str) -> list[str]:
    """Versions present in the record table at `path` (oldest first)."""
    table = read_existing(spark, path)
    found = table.select(VERSION_COL).distinct().collect() if table else []
    return sorted(str(r[0]) for r in found)


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None where there is nothing or a folder without
    data files; any other failure to read it is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"{VERSION_COL}={version}"))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """All dated snapshot rows; days may have been given different columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Newest version of a record table, or None when there is none."""
    found = versions(spark, path)
    return read_version(spark, path, found[-1]) if found else None


def merge_columns(base: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Supplied columns of `updates` replace the stored ones per key; all
    other stored columns stay; new keys are inserted (missing columns null)."""
    if base is None:
        return updates
    supplied = [c for c in updates.columns if c != key]
    kept = [c for c in base.columns if c != key and c not in supplied]
    b = base.select(key, F.struct(*[c for c in base.columns if c != key]).alias("_b"))
    u = updates.select(key, F.struct(*supplied).alias("_u"), F.lit(True).alias("_has"))
    j = b.join(u, key, "full")
    cols = [F.when(F.col("_has"), F.col(f"_u.{c}")).otherwise(
        F.col(f"_b.{c}") if c in base.columns else F.lit(None)).alias(c) for c in supplied]
    cols += [F.col(f"_b.{c}").alias(c) for c in kept]
    return j.select(key, *cols)


def publish_records(spark: SparkSession, updates: DataFrame, key: str, path: str, version: str) -> DataFrame:
    """Merge `updates` into version `version` of the record table, which starts
    from the newest older one.  Returns the written version."""
    older = [v for v in versions(spark, path) if v <= version]
    base = read_version(spark, path, older[-1]) if older else None
    merged = merge_columns(base, updates, key)
    if older and older[-1] == version:
        merged = merged.checkpoint()  # it replaces the files that it was read from
    replace_partition(merged, path, {VERSION_COL: version})
    return read_version(spark, path, version)


def write_snapshot(updates: DataFrame, key: str, path: str, day: str, day_col: str = "d") -> None:
    """Merge the rows into the dated snapshot of `day` (that day's partition only)."""
    base = read_existing(updates.sparkSession, os.path.join(path, f"{day_col}={day}"))
    merged = updates if base is None else merge_columns(base, updates, key).checkpoint()
    replace_partition(merged, path, {day_col: day})


def publish_with_snapshot(spark: SparkSession, updates: DataFrame, key: str, record_path: str,
                          snapshot_path: str, day: str) -> DataFrame:
    """Update the record table (version `day`) and write the same values as
    the day's snapshot rows."""
    written = publish_records(spark, updates, key, record_path, day)
    write_snapshot(updates, key, snapshot_path, day)
    return written


def store_part(updates: DataFrame, key: str, path: str, job: str, day: str) -> None:
    """Store what `job` found on `day`: its snapshot of that day, and its part of
    the latest record, which keeps the keys that only earlier days had.

    A job writes to folders of its own only, so jobs need not wait for each
    other.  `updates` has one row per key.  Storing a day again replaces it.
    """
    replace_partition(updates, f"{path}/snapshot/{job}", {VERSION_COL: day})
    spark = updates.sparkSession
    snapshot = spark.read.schema(updates.schema).parquet(f"{path}/snapshot/{job}/{VERSION_COL}={day}")
    latest = f"{path}/latest/{job}"
    older = [v for v in versions(spark, latest) if v < day]
    found = snapshot.withColumn("since", F.lit(day))
    if older:
        before = read_version(spark, latest, older[-1]).join(snapshot.select(key), key, "left_anti")
        found = found.unionByName(before)
    replace_partition(found, latest, {VERSION_COL: day})


def read_parts(spark: SparkSession, key: str, path: str, columns: Mapping[str, str], day: str, latest: bool) -> DataFrame:
    """One row per key with the columns of every job, null where a job has none.

    `columns` declares the columns of each job.  Read are the snapshots of `day`
    or, with `latest`, each job's newest values up to that day.  All parts are
    stacked and meet in one aggregate by key; each column comes from one row.
    """
    parts = []
    for job, fields in columns.items():
        folder = f"{path}/{'latest' if latest else 'snapshot'}/{job}"
        found = [v for v in versions(spark, folder) if v <= day] if latest else [day]
        place = f"{folder}/{VERSION_COL}={found[-1]}" if found else None
        schema = f"{key} long, {fields}"
        exists = place is not None and read_existing(spark, place) is not None
        parts.append(spark.read.schema(schema).parquet(place) if exists else spark.createDataFrame([], schema))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(key).agg(*(F.first(c, ignorenulls=True).alias(c) for c in stacked.columns if c != key))
