"""Nested social posts: flattening, per-author counts and relational export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.sources.records import read_existing
from snaprank.sources.sinks import write_jdbc
from snaprank.sources.tables import Tables

METRICS = ["retweet_count", "reply_count", "quote_count", "like_count"]
AUTHOR_FIELDS = ["name", "username", "location"]


def read_posts_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Posts stored as JSON lines (one nested post object per line), read
    with a declared schema such as that of an existing post table: no
    inference pass over the files, and fields missing in a line come back
    null instead of failing the read."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def flatten_posts(posts: DataFrame) -> DataFrame:
    """One flat row per post: metrics, first link, author fields, and the
    verified flag as 'T' / 'F'."""
    first = F.get(F.col("entities.urls"), 0)
    verified = F.col("author.verified")
    return posts.select(
        "post_id", "created_at", "text", "source",
        *[F.col(f"public_metrics.{m}").alias(m) for m in METRICS],
        first["url"].alias("first_url"), first["display_url"].alias("first_display_url"),
        F.col("author.author_id").alias("author_id"),
        *[F.col(f"author.{c}").alias(c) for c in AUTHOR_FIELDS],
        F.when(verified, F.lit("T")).when(~verified, F.lit("F")).alias("verified"),
        F.col("author.description").alias("description"))


def export_rows(flat: DataFrame, existing_ids: DataFrame | None = None) -> DataFrame:
    """Rows to append to the post table: new post ids only, with a zero
    vote count."""
    rows = flat.withColumn("user_votes", F.lit(0).cast("int"))
    if existing_ids is not None:
        rows = rows.join(existing_ids.select("post_id").distinct(), "post_id", "left_anti")
    return rows


def export_to_files(spark: SparkSession, flat: DataFrame, path: str) -> DataFrame:
    """Append new posts to a Parquet post table at `path` (created when
    absent); returns the rows written.

    The new rows are checkpointed (in the session's shared checkpoint folder)
    before the append, so the returned frame does not re-read the grown table.
    """
    rows = export_rows(flat, read_existing(spark, path)).checkpoint(eager=True)
    rows.write.mode("append").parquet(path)
    return rows


def export_to_database(spark: SparkSession, flat: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None, new_table: bool = False) -> None:
    """Append new posts to a relational table through a caller-supplied JDBC
    connection.  With `new_table` the writer creates it; without, a table that
    can't be read is an error, never an empty one."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT post_id FROM {table}")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    write_jdbc(export_rows(flat, None if new_table else reader.load()), url, table, properties)


def author_counts(posts: DataFrame) -> DataFrame:
    """Posts and summed likes per author id (missing ids form one group)."""
    return posts.groupBy(F.col("author.author_id").alias("author_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.coalesce(F.col("public_metrics.like_count"), F.lit(0))).cast("long").alias("likes"))


# ---------------------------------------------------------------- jobs


def post_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat rows of all posts."""
    return flatten_posts(Tables(spark, base_dir).posts)


def post_table_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows an export into a new, empty post table would write."""
    return export_rows(flatten_posts(Tables(spark, base_dir).posts))


def post_author_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and likes per author."""
    return author_counts(Tables(spark, base_dir).posts)


# ------------------------------------------- equivalent SQL (DuckDB), for tests

POST_FLATTEN_SQL = """
SELECT post_id, created_at, text, source,
       public_metrics.retweet_count AS retweet_count, public_metrics.reply_count AS reply_count,
       public_metrics.quote_count AS quote_count, public_metrics.like_count AS like_count,
       entities.urls[1].url AS first_url, entities.urls[1].display_url AS first_display_url,
       author.author_id AS author_id, author.name AS name, author.username AS username,
       author.location AS location,
       CASE WHEN author.verified THEN 'T' WHEN NOT author.verified THEN 'F' END AS verified,
       author.description AS description
FROM posts
"""

POST_TABLE_EXPORT_SQL = f"""
SELECT *, 0::INTEGER AS user_votes FROM ({POST_FLATTEN_SQL})
"""

POST_AUTHOR_COUNTS_SQL = """
SELECT author.author_id AS author_id, count(*) AS posts,
       sum(coalesce(public_metrics.like_count, 0))::BIGINT AS likes
FROM posts GROUP BY 1
"""
