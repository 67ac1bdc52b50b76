import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaprank.operators.overlap import shared_members
from snaprank.plans import audience, creator_record, indices, reviews, text_corpus, vocabulary
from snaprank.sources.raw_files import read_csv_files, write_csv_files
from snaprank.sources.records import read_parts, store_part
from tests.oracle import assert_matches


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_jobs_store_in_any_order_and_twice_without_losing_columns(spark, sf_dir, scratch_dir):
    day = creator_record.DEFAULT_DAY
    whole = rows_of(creator_record.creator_record_refresh(spark, sf_dir, day, os.path.join(scratch_dir, "a")))
    jobs, store = list(creator_record.PARTS.items()), os.path.join(scratch_dir, "b")
    for name, job in [*jobs[::-1], jobs[2]]:
        store_part(job(spark, sf_dir, day), "creator_id", store, name, day)
    assert rows_of(creator_record.creator_snapshot(spark, store, day)) == whole
    want = {}
    for name, job in jobs:
        for row in job(spark, sf_dir, day).collect():
            want.setdefault(row["creator_id"], {}).update(row.asDict())
    assert len(whole) == len(want)
    for row in creator_record.creator_snapshot(spark, store, day).collect():
        found = row.asDict()
        assert {k: v for k, v in found.items() if v is not None and k != "d"} == {
            k: v for k, v in want[row["creator_id"]].items() if v is not None}


def test_latest_record_keeps_creators_of_earlier_days(spark, scratch_dir):
    # Made-up results of two jobs on two days; one of them found nothing on the first.
    columns = {"label": "label string", "reach": "reach long"}
    labels = spark.createDataFrame([(1, "a"), (2, "b")], "creator_id long, label string")
    reach = spark.createDataFrame([(2, 5)], "creator_id long, reach long")
    store_part(labels, "creator_id", scratch_dir, "label", "20240301")
    store_part(reach.where("false"), "creator_id", scratch_dir, "reach", "20240301")
    store_part(labels.where("creator_id = 2").withColumn("label", F.lit("c")), "creator_id", scratch_dir, "label", "20240302")
    store_part(reach, "creator_id", scratch_dir, "reach", "20240302")

    def read(day, latest):
        return rows_of(read_parts(spark, "creator_id", scratch_dir, columns, day, latest))

    assert read("20240301", True) == [(1, "a", None), (2, "b", None)]
    assert read("20240302", True) == [(1, "a", None), (2, "c", 5)]
    assert read("20240302", False) == [(2, "c", 5)]
    assert read("20240305", False) == []


@pytest.mark.parametrize("few, block", [(1, 4), (3, 2), (32, 512)])
def test_shared_members_equal_brute_force(spark, few, block):
    rng = random.Random(6)
    members = {m: rng.sample(range(40), rng.choice([1, 2, 2, 5, 30])) for m in range(60)}
    pairs = spark.createDataFrame([(g, m) for m, groups in members.items() for g in groups], "g long, m long")
    want = Counter(p for groups in members.values() for p in itertools.combinations(sorted(groups), 2))
    found = {(r["a"], r["b"]): r["shared"] for r in shared_members(pairs, "g", "m", few, block).collect()}
    assert found == want


def test_follower_of_very_many_creators_is_spread_over_tasks(spark):
    follows = spark.range(3000).select(F.col("id").alias("creator_id"), F.lit(1).cast("long").alias("follower_id"))
    shared = shared_members(follows, "creator_id", "follower_id", block=300)
    assert shared.count() == 3000 * 2999 // 2
    top = audience.audience_overlap(follows.where("creator_id < 40"))
    assert top.count() == 400 and top.where("share != 1 OR other_id > 10").count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(audience.creator_audience_overlap, audience.CREATOR_AUDIENCE_OVERLAP_SQL),
                                      (indices.creator_day_influence_index, indices.CREATOR_DAY_INFLUENCE_INDEX_SQL)])
def test_jobs_equal_their_statements(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_matches(job(spark, path), path, sql) > 0


def test_day_influence_changes_one_column_of_one_day(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "daily")
    daily = spark.read.parquet(os.path.join(small_dir, "creator_daily.parquet"))
    daily.write.partitionBy("d").parquet(table)
    for _ in range(2):
        scores = indices.creator_day_influence_index(spark, small_dir, "20240315", table)
        stored = spark.read.schema(daily.schema).parquet(table).select(daily.columns)
        assert rows_of(stored.where("d != '20240315'")) == rows_of(daily.where("d != '20240315'"))
        changed = stored.where("d = '20240315'")
        assert rows_of(changed.drop("influence")) == rows_of(daily.where("d = '20240315'").drop("influence"))
        assert rows_of(changed.select("creator_id", "influence").distinct()) == rows_of(scores.select("creator_id", "scaled"))


def test_csv_files_give_back_every_character(spark, scratch_dir):
    texts = ['a "quoted", text', "two\nlines\r\nand\rmore", "back\\slash\\", '"', '\\"', " outer  ", "nan", "null", "NULL", "\t", "#x",
             "café 中文 \U0001f600", ",", "\n", "''", "a\\\nb", "\\N", "x" * 200_000]
    rows = [(i, t, "s1" if i % 2 else "s2") for i, t in enumerate(texts)] + [(100, None, "s1"), (101, "", "s2")]
    folder = os.path.join(scratch_dir, "csv")
    write_csv_files(spark.createDataFrame(rows, "n long, text string, part string"), folder, "part")
    found = {r["n"]: (r["text"], r["part"]) for r in read_csv_files(spark, folder, "n long, text string, part string").collect()}
    assert found == {n: (t or None, p) for n, t, p in rows}


def test_corpus_of_raw_files_equals_the_tables(spark, odd_dir, scratch_dir):
    files, sheets, abstracts = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("review_files", "review_rows", "abstracts"))
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(f"{raw}/reviews")
    for row in files.collect():
        with open(f"{raw}/reviews/{row['file_name']}", "w", encoding="utf-8", newline="") as out:
            out.write(row["body"])
    write_csv_files(sheets.select("row_no", F.col("review_text").alias("reviewText"), "summary", F.col("review_time").alias("reviewTime"), "sheet"),
                    f"{raw}/sheets", "sheet")
    write_csv_files(abstracts.select("abstract_id", "split", "abstract", "label"), f"{raw}/abstracts")
    corpus = text_corpus.import_corpus(spark, raw, os.path.join(scratch_dir, "corpus"))
    want = [("review", r["file_name"], r["record_no"], r["review_date"], r["summary"] or None, r["review_text"] or None, None)
            for r in reviews.review_file_parse(spark, odd_dir).collect()]
    want += [("sheet", r["sheet"], r["row_no"], r["day"], r["summary"] or None, r["review_text"] or None, None)
             for r in vocabulary.review_sheet_union(spark, odd_dir).collect()]
    want += [("abstract", r["split"], r["abstract_id"], None, None, r["abstract"] or None, r["label"] or None) for r in abstracts.collect()]
    assert rows_of(corpus) == sorted(want, key=str)
