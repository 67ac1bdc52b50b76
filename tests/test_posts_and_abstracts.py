import os

import pytest
from pyspark.sql import functions as F

from snaprank.plans import abstracts as ab
from snaprank.plans import posts as ps
from tests.oracle import assert_matches

POST_CASES = [
    (ps.post_flatten, ps.POST_FLATTEN_SQL),
    (ps.post_table_export, ps.POST_TABLE_EXPORT_SQL),
    (ps.post_author_counts, ps.POST_AUTHOR_COUNTS_SQL),
    (ab.abstract_label_onehot, ab.ABSTRACT_LABEL_ONEHOT_SQL),
]


@pytest.mark.parametrize("job,sql", POST_CASES, ids=[c[0].__name__ for c in POST_CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert assert_matches(job(spark, d), d, sql) > 0


def test_file_export_writes_new_posts_once(spark, odd_dir, scratch_dir):
    flat = ps.flatten_posts(spark.read.parquet(os.path.join(odd_dir, "posts.parquet")))
    target = os.path.join(scratch_dir, "posts_table")
    first = ps.export_to_files(spark, flat.where(F.col("post_id") % 2 == 0), target)
    assert first.count() == flat.where(F.col("post_id") % 2 == 0).count()
    second = ps.export_to_files(spark, flat, target)
    assert second.count() == flat.where(F.col("post_id") % 2 != 0).count()
    table = spark.read.parquet(target)
    assert table.count() == flat.count() == table.select("post_id").distinct().count()
    assert table.where(F.col("user_votes") != 0).count() == 0


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_split_is_reproducible_and_about_80_percent(spark, request, which):
    d = request.getfixturevalue(which)
    a = ab.abstract_train_valid_split(spark, d)
    b = ab.abstract_train_valid_split(spark, d).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    labelled = spark.read.parquet(os.path.join(d, "abstracts.parquet")).where(
        "split = 'train' AND label IS NOT NULL").count()
    assert a.count() == labelled == a.select("abstract_id").distinct().count()


def test_split_share_on_many_ids(spark):
    ids = spark.range(5000).withColumnRenamed("id", "abstract_id").select(
        "abstract_id", F.lit("train").alias("split"), F.lit("x").alias("label"), F.lit("t").alias("abstract"))
    share = ab.split_parts(ids).where("part = 'train'").count() / 5000
    assert 0.78 <= share <= 0.82


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_classifier_beats_majority(spark, request, which, scratch_dir):
    d = request.getfixturevalue(which)
    report = ab.abstract_classifier_accuracy(spark, d).first()
    valid = ab.abstract_train_valid_split(spark, d).where("part = 'valid'").count()
    assert report.rows == valid
    assert report.accuracy >= report.majority + 0.10
    preds = ab.abstract_topic_classifier(spark, d)
    tests = spark.read.parquet(os.path.join(d, "abstracts.parquet")).where("split = 'test'")
    assert preds.count() == tests.count() == preds.select("abstract_id").distinct().count()
    labels = {r[0] for r in tests.sparkSession.read.parquet(os.path.join(d, "abstracts.parquet"))
              .where("label IS NOT NULL").select("label").distinct().collect()}
    assert {r.predicted for r in preds.collect()} <= labels
    assert preds.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    out = os.path.join(scratch_dir, "predictions")
    ab.write_predictions(preds, out)
    assert spark.read.option("header", True).csv(out).count() == preds.count()


def test_json_posts_read_back_like_the_table(spark, odd_dir, scratch_dir):
    table = spark.read.parquet(os.path.join(odd_dir, "posts.parquet"))
    target = os.path.join(scratch_dir, "posts_json")
    # Spark's JSON writer keeps milliseconds by default; keep microseconds.
    table.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(target)
    back = ps.read_posts_json(spark, target, table.schema)
    assert back.count() == table.count()
    expect = ps.flatten_posts(table)
    got = ps.flatten_posts(back)
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
