import os

from pyspark.sql import functions as F

from snaprank.streaming import comments as sc
from tests.oracle import assert_matches


def _stage_files(spark, sf_dir, src):
    """Split the comment table into three arrival files: early rows, later
    rows, and a replay of some early rows delivered again."""
    comments = spark.read.parquet(os.path.join(sf_dir, "video_comments.parquet"))
    cut = comments.select(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    early = comments.where(F.col("ingested_at") <= F.lit(cut))
    late = comments.where(F.col("ingested_at") > F.lit(cut))
    return early, late, early.where(F.col("comment_id") % 3 == 0)


def _drop(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ingest_survives_restart_and_replay(spark, sf_dir, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    early, late, replay = _stage_files(spark, sf_dir, src)
    _drop(early, src, "f1")
    source = os.path.join(src, "*")
    sc.start_comment_ingest(sc.comment_stream(spark, source), table, ckpt).awaitTermination()
    first = spark.read.parquet(table).count()
    _drop(late, src, "f2")
    _drop(replay, src, "f3")
    sc.start_comment_ingest(sc.comment_stream(spark, source), table, ckpt).awaitTermination()
    sc.start_comment_ingest(sc.comment_stream(spark, source), table, ckpt).awaitTermination()
    out = spark.read.parquet(table)
    assert first > 0
    assert out.count() == out.select("comment_id").distinct().count()
    assert_matches(out.drop("day"), sf_dir, sc.COMMENT_STREAM_INGEST_SQL)


def test_minute_counts_survive_restart(spark, sf_dir, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    table, ckpt = os.path.join(scratch_dir, "updates"), os.path.join(scratch_dir, "ckpt")
    early, late, replay = _stage_files(spark, sf_dir, src)
    _drop(early, src, "f1")
    source = os.path.join(src, "*")
    sc.start_minute_counts(sc.comment_stream(spark, source), table, ckpt).awaitTermination()
    _drop(late, src, "f2")
    sc.start_minute_counts(sc.comment_stream(spark, source), table, ckpt).awaitTermination()
    _drop(replay, src, "f3")
    sc.start_minute_counts(sc.comment_stream(spark, source), table, ckpt).awaitTermination()
    stored = spark.read.parquet(table)
    assert_matches(sc.current_minute_counts(stored), sf_dir, sc.COMMENT_MINUTE_COUNTS_STREAM_SQL)
    assert stored.count() <= 2 * sc.current_minute_counts(stored).count()


def test_minute_counts_of_many_small_batches(spark, small_dir, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, x) for x in ("incoming", "counts", "ckpt"))
    comments = spark.read.parquet(os.path.join(small_dir, "video_comments.parquet"))
    arrival = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    cuts = [-1, *comments.select(F.percentile_approx(arrival, [n / 6 for n in range(1, 6)])).first()[0], 1 << 62]
    for part, (after, until) in enumerate(zip(cuts, cuts[1:])):
        _drop(comments.where((arrival > after) & (arrival <= until)), src, f"f{part}")
    sc.start_minute_counts(sc.comment_stream(spark, os.path.join(src, "*"), max_files=1), table, ckpt).awaitTermination()
    stored = spark.read.parquet(table)
    assert stored.agg(F.max("batch")).first()[0] >= 5
    assert stored.groupBy("day").agg(F.countDistinct("slot").alias("n")).where("n > 2").count() == 0
    assert_matches(sc.current_minute_counts(stored), small_dir, sc.COMMENT_MINUTE_COUNTS_STREAM_SQL)


def test_a_first_batch_without_valid_comments(spark, small_dir, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, x) for x in ("incoming", "table", "ckpt"))
    comments = spark.read.parquet(os.path.join(small_dir, "video_comments.parquet")).limit(20).checkpoint()
    for name, batch in (("f1", comments.withColumn("video_id", F.lit(None).cast("long"))), ("f2", comments)):
        _drop(batch, src, name)
        sc.start_comment_ingest(sc.comment_stream(spark, os.path.join(src, "*")), table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == comments.select("comment_id").distinct().count()


def test_stream_jobs_match_sql(spark, odd_dir):
    assert_matches(sc.comment_stream_ingest(spark, odd_dir), odd_dir, sc.COMMENT_STREAM_INGEST_SQL)
    assert_matches(sc.comment_minute_counts_stream(spark, odd_dir), odd_dir, sc.COMMENT_MINUTE_COUNTS_STREAM_SQL)


def test_a_comment_six_days_late_arrives(spark, sf_dir, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, x) for x in ("incoming", "table", "ckpt"))
    comments = spark.read.parquet(os.path.join(sf_dir, "video_comments.parquet")).limit(50).checkpoint()
    late = comments.limit(1).select("*").withColumn("comment_id", F.lit(-1).cast("long")).withColumn(
        "ingested_at", F.expr("ingested_at - interval 6 days"))
    for name, batch in (("f1", comments), ("f2", late), ("f3", late)):
        _drop(batch, src, name)
        sc.start_comment_ingest(sc.comment_stream(spark, os.path.join(src, "*")), table, ckpt).awaitTermination()
    assert spark.read.parquet(table).where("comment_id = -1").count() == 1
