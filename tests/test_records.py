import os

from pyspark.sql import functions as F

from snaprank.plans import audience, indices, publish
from snaprank.sources import records
from snaprank.sources.sinks import write_board


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_column_merge_keeps_other_columns_and_inserts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "creator_record")
    # Made-up records: three creators with a name and a label.
    base = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", None)],
                                 "creator_id long, name string, label string")
    records.publish_records(spark, base, "creator_id", path, "20240301")
    upd = spark.createDataFrame([(2, "z"), (4, "w")], "creator_id long, label string")
    out = records.publish_records(spark, upd, "creator_id", path, "20240302")
    got = {r.creator_id: (r.name, r.label) for r in out.collect()}
    assert got == {1: ("a", "x"), 2: ("b", "z"), 3: ("c", None), 4: (None, "w")}
    first = _rows(out)
    again = records.publish_records(spark, upd, "creator_id", path, "20240302")
    assert _rows(again) == first
    assert records.versions(spark, path) == ["20240301", "20240302"]
    assert _rows(records.read_records(spark, path)) == first


def test_profiles_and_indices_reach_the_record_with_snapshots(spark, sf_dir, scratch_dir):
    record, snaps = os.path.join(scratch_dir, "creators"), os.path.join(scratch_dir, "creator_daily_out")
    prof = publish.wide_profile(audience.creator_audience_profile(spark, sf_dir), "creator_id",
                                publish.CREATOR_FACETS)
    publish.store(spark, prof, "creator_id", record, "20240330")
    idx = indices.creator_influence_index(spark, sf_dir).select("creator_id", F.col("index").alias("influence_index"))
    out = publish.store(spark, idx, "creator_id", record, "20240331", snaps)
    assert out.select("creator_id").distinct().count() == out.count()
    assert {"province_distribution", "age_mode", "influence_index"} <= set(out.columns)
    kept = out.where(F.col("province_distribution").isNotNull()).count()
    assert kept == prof.where(F.col("province_distribution").isNotNull()).count()
    snap = spark.read.parquet(snaps)
    assert snap.where(F.col("d") == "20240331").count() == idx.count()


def test_jobs_of_one_day_keep_each_others_columns(spark, scratch_dir):
    record, snaps = os.path.join(scratch_dir, "records"), os.path.join(scratch_dir, "snapshots")
    # Made-up results of three jobs about the same creators.
    jobs = [spark.createDataFrame([(1, 5), (2, 6)], f"creator_id long, {name} long") for name in ("label", "reach", "score")]
    for job in (*jobs, jobs[0], jobs[2]):
        records.publish_with_snapshot(spark, job, "creator_id", record, snaps, "20240301")
    want = [("1", "5", "5", "5"), ("2", "6", "6", "6")]
    columns = ["creator_id", "label", "reach", "score"]
    assert _rows(records.read_records(spark, record).select(columns)) == want
    assert _rows(records.read_snapshots(spark, snaps).select(columns)) == want


def test_boards_of_jobs_and_days_stay_apart(spark, scratch_dir):
    path = os.path.join(scratch_dir, "boards")
    rows = spark.createDataFrame([("A", 1), ("B", 1)], "board string, rank int")
    for job, day in (("day", "1"), ("week", "1"), ("day", "2")):
        write_board(rows, path, job, day)
    write_board(rows.where("board = 'A'"), path, "day", "1")
    found = spark.read.parquet(path).groupBy("job", "run_day").count()
    assert _rows(found) == [("day", "1", "1"), ("day", "2", "2"), ("week", "1", "2")]
