import os

import pytest
from pyspark.sql import functions as F

from snaprank.plans import ingest as ig
from snaprank.plans import master as ms
from tests.oracle import assert_matches

CASES = [
    (ig.creator_daily_ingest, ig.CREATOR_DAILY_INGEST_SQL),
    (ig.product_daily_ingest, ig.PRODUCT_DAILY_INGEST_SQL),
    (ig.video_daily_ingest, ig.VIDEO_DAILY_INGEST_SQL),
    (ig.follows_ingest, ig.FOLLOWS_INGEST_SQL),
    (ms.creator_master_upsert, ms.CREATOR_MASTER_UPSERT_SQL),
    (ms.creator_partial_upsert, ms.CREATOR_PARTIAL_UPSERT_SQL),
    (ms.creator_daily_key_check, ms.CREATOR_DAILY_KEY_CHECK_SQL),
    (ms.comment_orphan_check, ms.COMMENT_ORPHAN_CHECK_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, job, sql):
    assert assert_matches(job(spark, sf_dir), sf_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_upserts_are_idempotent(spark, odd_dir):
    t_creators = spark.read.parquet(os.path.join(odd_dir, "creators.parquet"))
    daily = spark.read.parquet(os.path.join(odd_dir, "creator_daily.parquet"))
    changes = ms.day_changes(daily, "20240330")
    for merge in (ms.master_upsert, ms.partial_upsert):
        once = merge(t_creators, changes)
        twice = merge(once, changes)
        assert _rows(once) == _rows(twice)
        assert once.select("creator_id").distinct().count() == once.count()


def test_ingest_quarantines_bad_rows(spark):
    # Made-up snapshot rows: a valid one, a null id, an impossible day and a repeat.
    raw = spark.createDataFrame(
        [("20240301", 1, "a", "x", None, 1, 5, "", "null", "美食", 1.0, None),
         ("20240301", None, "b", "x", 1, 1, 5, "p", "c", "l", 1.0, 2),
         ("20240230", 2, "c", "x", 1, 1, 5, "p", "c", "l", 1.0, 2),
         ("20240301", 1, "a", "x", None, 1, 5, "", "null", "美食", 1.0, None)],
        "d string, creator_id long, nickname string, avatar string, likes_total long, following long, "
        "followers long, province string, city string, label string, influence double, verified int")
    kept, rejected = ig.clean_creator_daily(raw)
    rows = kept.collect()
    assert len(rows) == 1
    assert rows[0].likes_total == 0 and rows[0].verified == 0
    assert rows[0].province is None and rows[0].city is None and rows[0].label == "美食"
    assert sorted(r.reject_reason for r in rejected.collect()) == ["bad_day", "null_creator_id"]


def test_day_partitions_are_replaced_only_for_loaded_days(spark, odd_dir, scratch_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "creator_daily.parquet"))
    table = os.path.join(scratch_dir, "creator_daily")
    quarantine = os.path.join(scratch_dir, "quarantine")
    kept, rejected = ig.clean_creator_daily(raw)
    ig.load_day_partitioned(kept, rejected, table, quarantine, "d", "first")
    first = spark.read.parquet(table).count()
    day = kept.where(F.col("d") == "20240330")
    ig.load_day_partitioned(day, rejected.limit(0), table, quarantine, "d", "second")
    ig.load_day_partitioned(day, rejected.limit(0), table, quarantine, "d", "second")
    assert spark.read.parquet(table).count() == first


def test_follow_pair_days_merge_is_rerun_safe(spark, odd_dir, scratch_dir):
    follows = spark.read.parquet(os.path.join(odd_dir, "follows.parquet"))
    path = os.path.join(scratch_dir, "pair_days")
    # One event comes a load late, for a day that is already stored.
    late = follows.limit(1).checkpoint()
    rest = follows.exceptAll(late)
    for batch, load in ((rest, "1"), (late, "2"), (late, "2"), (rest, "1")):
        ig.load_follow_events(batch, path, load)
    merged = ig.merge_follow_pairs(spark.read.parquet(path))
    assert _rows(merged) == _rows(ig.follow_pairs(follows))
