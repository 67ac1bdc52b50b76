import os

import pytest

from snaprank.functions.dates import add_days
from snaprank.plans import  rank_table
from snaprank.sources import records
from snaprank.sources.sinks import replace_partition, write_board
from snaprank.plans.ingest import load_day_partitioned


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_publishing_all_boards_twice_and_for_another_day(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "ranks")
    first = rows_of(rank_table.rank_board_publish(spark, small_dir, table=table))
    assert {tuple(r[:2]) for r in first} == {(e, p) for e, p in rank_table.BOARD_JOBS}
    day = "20240330"
    rank_table.rank_board_publish(spark, small_dir, add_days(day, -1), table)
    assert rows_of(rank_table.read_ranks(spark, table, day)) == first
    assert rows_of(rank_table.rank_board_publish(spark, small_dir, day, table)) == first
    # A day on which nothing was observed takes all its boards away, and those of no other day.
    gone = rank_table.publish_ranks(rank_table.read_ranks(spark, table, "none"), table, add_days(day, -1))
    assert gone.count() == 0
    assert rows_of(rank_table.read_ranks(spark, table, day)) == first


def test_empty_results_replace_earlier_ones(spark, scratch_dir):
    boards, table, quarantine, record = (os.path.join(scratch_dir, n) for n in ("boards", "table", "quarantine", "record"))
    rows = spark.createDataFrame([("A", 1)], "board string, rank int")
    write_board(rows, boards, "day", "1")
    write_board(rows, boards, "week", "1")
    write_board(rows.where("false"), boards, "day", "1")
    assert rows_of(spark.read.parquet(boards)) == [("A", "1", "week", "1")]

    days = spark.createDataFrame([("20240301", 1)], "d string, creator_id long")
    load_day_partitioned(days, days, table, quarantine, "d", "first")
    load_day_partitioned(days, days.where("false"), table, quarantine, "d", "first")
    assert spark.read.parquet(quarantine).count() == 0

    labels = spark.createDataFrame([(1, "x")], "creator_id long, label string")
    records.publish_records(spark, labels.where("false"), "creator_id", record, "20240301")
    assert rows_of(records.publish_records(spark, labels, "creator_id", record, "20240302")) == [("1", "x")]
    replace_partition(labels.where("false"), record, {"version": "20240302"})
    assert records.read_version(spark, record, "20240302").count() == 0
