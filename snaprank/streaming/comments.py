"""Streaming comment jobs: a clean, exactly-once comment table and live
per-creator, per-minute comment counts.

Both read comment files with Structured Streaming.  Progress (source
offsets, de-duplication and aggregation state, sink commits) lives in a
checkpoint folder under the session's shared `spark.checkpoint.dir`, so a
stopped query resumes where it left off, and replayed input is recognised
instead of counted again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaprank.functions.calendar import DEFAULT_BIRTHDAY
from snaprank.session import run_folder
from snaprank.sources.records import read_existing
from snaprank.sources.sinks import write_partitions
from snaprank.sources.tables import SCHEMAS

# Comments may be ingested up to six days after they were written; the
# event-time watermark keeps a margin above that.
LATE_DELAY = "7 days"
UNKNOWN_BIRTHDAYS = ("", "未知", DEFAULT_BIRTHDAY)


def _instant(col: str) -> F.Column:
    """Event-time column for watermarks: the stored UTC wall-clock time as a
    session timestamp (sessions run in UTC, so the cast is the identity)."""
    return F.col(col).cast("timestamp")


def comment_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Comment rows arriving as Parquet files at `source`: a folder that
    new files land in, or a glob of files."""
    reader = spark.readStream.schema(SCHEMAS["video_comments"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def table_files(base_dir: str, name: str) -> str:
    """Glob matching the Parquet file(s) of table `name` in `base_dir`, for
    use as a streaming source."""
    return os.path.join(base_dir, f"{name}.parque[t]")


def clean_comments(comments: DataFrame) -> DataFrame:
    """Valid comments with unknown birthdays and genders set to null."""
    b, g = F.col("birthday"), F.col("gender")
    return comments.where(F.col("video_id").isNotNull() & F.col("commenter_id").isNotNull()).select(
        "comment_id", "video_id", "creator_id", "commenter_id", "created_at", "ingested_at",
        F.when(g.isin(0, 1, 2), g).alias("gender"),
        F.when(~b.isin(*UNKNOWN_BIRTHDAYS), b).alias("birthday"))


def start_comment_ingest(comments: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each comment once to `table`, partitioned by the day it was
    written.  Each batch is compared with the stored comments of its own days,
    so copies and replays are recognised and a comment may come at any delay."""
    def write_batch(batch: DataFrame, _: int) -> None:
        new = batch.dropDuplicates(["comment_id"]).withColumn("day", F.to_date("created_at"))
        days = [r[0] for r in new.select("day").distinct().collect()]
        if not days:
            return
        stored = read_existing(batch.sparkSession, table)
        if stored is not None:
            new = new.join(stored.where(F.col("day").isin(days)).select("day", "comment_id"), ["day", "comment_id"], "left_anti")
        new.write.mode("append").partitionBy("day").parquet(table)

    writer = clean_comments(comments).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def minute_counts(comments: DataFrame) -> DataFrame:
    """Running comment counts per creator and minute of comment time."""
    once = (comments.where(F.col("creator_id").isNotNull())
            .withColumn("_event", _instant("created_at"))
            .withWatermark("_event", LATE_DELAY)
            .dropDuplicatesWithinWatermark(["comment_id"]))
    return once.groupBy("creator_id", F.window("_event", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("comments")).select(
        "creator_id", F.col("w.start").cast("timestamp_ntz").alias("minute"), "comments")


def start_minute_counts(comments: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the counts of each day in `table`, corrected by every micro-batch.

    A day has two slots.  A batch that changes a day merges its updates with the
    newer slot and writes the result to the older one, so storage doesn't grow
    with the number of batches, and a batch that fails halfway or runs again
    finds what it started from.  `current_minute_counts` reads the newer slots.
    """
    def write_batch(updates: DataFrame, batch_id: int) -> None:
        new = updates.withColumn("day", F.to_date("minute"))
        days = [r[0] for r in new.select("day").distinct().collect()]
        if not days:
            return
        spark = updates.sparkSession
        stored = read_existing(spark, table)
        if stored is None:
            stored = spark.createDataFrame([], "creator_id long, minute timestamp_ntz, comments long, batch long, day date, slot int")
        before = newest_slots(stored.where(F.col("day").isin(days) & (F.col("batch") < batch_id)))
        kept = before.join(new, ["creator_id", "minute"], "left_anti").select(*new.columns)
        used = before.select("day", "slot").distinct()
        merged = new.unionByName(kept).join(F.broadcast(used), "day", "left")  # one row per day of the batch
        write_partitions(merged.withColumn("slot", F.coalesce(1 - F.col("slot"), F.lit(0))).withColumn(
            "batch", F.lit(batch_id).cast("long")), table, ["day", "slot"])

    writer = (minute_counts(comments).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def newest_slots(stored: DataFrame) -> DataFrame:
    """The rows that the last batch of each day wrote."""
    last = stored.groupBy("day").agg(F.max("batch").alias("batch"))
    return stored.join(last, ["day", "batch"])


def current_minute_counts(stored: DataFrame) -> DataFrame:
    """Comments per creator and minute, from the table of `start_minute_counts`."""
    return newest_slots(stored).select("creator_id", "minute", "comments")


# ---------------------------------------------------------------- jobs


def comment_stream_ingest(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Run the ingest stream over the comment files to completion and return the
    resulting comment table.  `run` is the folder of its table and progress; a
    run that names it again goes on where the last one stopped."""
    run = run or run_folder(spark, "comment_stream_ingest")
    table = os.path.join(run, "table")
    query = start_comment_ingest(comment_stream(spark, table_files(base_dir, "video_comments")),
                                 table, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(table).select(
        "comment_id", "video_id", "creator_id", "commenter_id", "created_at", "ingested_at", "gender", "birthday")


def comment_minute_counts_stream(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Run the minute-count stream over the comment files to completion and
    return the current counts.  `run` as for `comment_stream_ingest`."""
    run = run or run_folder(spark, "comment_minute_counts")
    table = os.path.join(run, "counts")
    query = start_minute_counts(comment_stream(spark, table_files(base_dir, "video_comments")),
                                table, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return current_minute_counts(spark.read.parquet(table))


COMMENT_STREAM_INGEST_SQL = """
SELECT comment_id, video_id, creator_id, commenter_id, created_at, ingested_at,
       CASE WHEN gender IN (0, 1, 2) THEN gender END AS gender,
       CASE WHEN birthday IN ('', '未知', '1993-01-01') THEN NULL ELSE birthday END AS birthday
FROM (SELECT *, row_number() OVER (PARTITION BY comment_id
          ORDER BY ingested_at, created_at, video_id, creator_id, commenter_id, gender, birthday) AS rn
      FROM video_comments WHERE video_id IS NOT NULL AND commenter_id IS NOT NULL)
WHERE rn = 1
"""

COMMENT_MINUTE_COUNTS_STREAM_SQL = """
SELECT creator_id, date_trunc('minute', created_at) AS minute, count(DISTINCT comment_id) AS comments
FROM video_comments WHERE creator_id IS NOT NULL GROUP BY 1, 2
"""
