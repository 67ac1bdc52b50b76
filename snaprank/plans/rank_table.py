"""The nightly run of all rank boards: one table that holds every board of every day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.dates import latest_calendar_day
from snaprank.plans import creator_boards, product_boards, video_boards
from snaprank.session import run_folder
from snaprank.sources.sinks import replace_partition
from snaprank.sources.tables import Tables

COLUMNS = ("entity string, period string, board string, d string, dim string, dim_value string, metric string, "
           "rank int, id string")

# What is ranked over which period by which jobs.
BOARD_JOBS = {
    ("creator", "day"): [creator_boards.creator_day_gain_board, creator_boards.creator_day_verified_board,
                         creator_boards.creator_day_region_board, creator_boards.creator_day_total_board,
                         creator_boards.creator_growth_day_board],
    ("product", "day"): [product_boards.product_day_board, product_boards.product_gender_day_board],
    ("video", "day"): [video_boards.video_product_day_board],
    ("creator", "week"): [creator_boards.creator_week_gain_board, creator_boards.creator_week_influence_board,
                          creator_boards.creator_growth_week_board],
    ("product", "week"): [product_boards.product_week_board, product_boards.product_gender_week_board],
    ("video", "week"): [video_boards.video_product_week_board],
}


def rank_rows(board: DataFrame, entity: str, period: str) -> DataFrame:
    """A job's board rows in the columns of the rank table."""
    metric = F.col("metric") if "metric" in board.columns else F.lit(None).cast("string")
    return board.select(F.lit(entity).alias("entity"), F.lit(period).alias("period"), "board", "d", "dim", "dim_value",
                        metric.alias("metric"), F.col("rank").cast("int").alias("rank"),
                        F.col(f"{entity}_id").cast("string").alias("id"))


def read_ranks(spark: SparkSession, table: str, run_day: str) -> DataFrame:
    """All board rows that the run for `run_day` left in the rank table."""
    rows = spark.read.schema(f"{COLUMNS}, run_day string").parquet(table)
    return rows.where(F.col("run_day") == run_day).drop("run_day")


def publish_ranks(boards: DataFrame, table: str, run_day: str) -> DataFrame:
    """Make `boards` the rank table's rows of `run_day` and read them back.

    All boards of the day are replaced together, so one that has become empty
    goes, and a repeated run changes nothing; other days stay as they are.
    """
    replace_partition(boards, table, {"run_day": run_day})
    return read_ranks(boards.sparkSession, table, run_day)


def rank_board_publish(spark: SparkSession, base_dir: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Compute every daily and weekly board for `day` (default: the latest creator
    snapshots) and publish them in the rank table at `table`, by default a new one."""
    day = day or latest_calendar_day(Tables(spark, base_dir).creator_daily, "d")
    boards = [rank_rows(job(spark, base_dir, day), entity, period)
              for (entity, period), jobs in BOARD_JOBS.items() for job in jobs]
    return publish_ranks(reduce(DataFrame.unionByName, boards), table or run_folder(spark, "rank-boards"), day)
