"""Typed readers for the platform's raw tables (one Parquet dataset each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

# Declared column types of each raw table; timestamps are UTC wall-clock
# values stored without zone.
SCHEMAS: dict[str, T.StructType] = {
    "creator_daily": T.StructType([
        T.StructField("d", T.StringType()),
        T.StructField("creator_id", T.LongType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("avatar", T.StringType()),
        T.StructField("likes_total", T.LongType()),
        T.StructField("following", T.LongType()),
        T.StructField("followers", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("influence", T.DoubleType()),
        T.StructField("verified", T.IntegerType()),
    ]),
    "product_daily": T.StructType([
        T.StructField("d", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("top_province", T.StringType()),
        T.StructField("top_city", T.StringType()),
        T.StructField("top_age", T.StringType()),
    ]),
    "video_daily": T.StructType([
        T.StructField("dt", T.StringType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("product_list", T.StringType()),
        T.StructField("likes", T.LongType()),
    ]),
    "video_comments": T.StructType([
        T.StructField("comment_id", T.LongType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("creator_id", T.LongType()),
        T.StructField("commenter_id", T.LongType()),
        T.StructField("created_at", _TS),
        T.StructField("ingested_at", _TS),
        T.StructField("gender", T.IntegerType()),
        T.StructField("birthday", T.StringType()),
    ]),
    "follows": T.StructType([
        T.StructField("creator_id", T.LongType()),
        T.StructField("follower_id", T.LongType()),
        T.StructField("followed_at", _TS),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet datasets."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: `Tables(spark, base_dir).product_daily`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
