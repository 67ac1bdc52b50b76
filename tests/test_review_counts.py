import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaprank.plans import vocabulary
from tests.oracle import assert_matches

COLUMNS = ["day", "kind", "term", "count", "texts"]


def counts_of(df):
    return sorted(tuple(r) for r in df.where("kind <> 'day'").select(COLUMNS).collect())


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_counts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(vocabulary.review_day_term_counts(spark, folder), folder, vocabulary.REVIEW_DAY_TERM_COUNTS_SQL)


def sheet(spark, rows):
    return spark.createDataFrame([("s", i, text, None, dt.date(2024, 1, day)) for i, (day, text) in enumerate(rows)],
                                 "sheet string, row_no long, review_text string, summary string, day date")


def test_days_load_in_any_order_and_again(spark, scratch_dir):
    # Made-up reviews: equal texts, a text without words and one that is missing.
    rows = sheet(spark, [(1, "Good good tea"), (1, "good tea"), (2, "good tea"), (2, "good tea"), (3, "..."), (3, None)])
    whole = counts_of(vocabulary.refresh_counts(rows, f"{scratch_dir}/whole"))
    assert (dt.date(2024, 1, 1), "word", "good", 3, 2) in whole
    assert (dt.date(2024, 1, 2), "pair", "good tea", 2, 2) in whole
    store = f"{scratch_dir}/days"
    for day in (3, 1, 2, 1):
        found = vocabulary.refresh_counts(rows.where(F.dayofmonth("day") == day), store)
    assert counts_of(found) == whole
    assert found.where("kind = 'day'").count() == 3
    loads = {r[0] for r in spark.read.parquet(store).select("load").distinct().collect()}
    assert loads == {0, 1, 2}  # the repeated day was not counted again


def test_only_changed_days_are_counted_again(spark, scratch_dir):
    vocabulary.refresh_counts(sheet(spark, [(1, "one"), (2, "two words"), (3, "three")]), scratch_dir)
    found = vocabulary.refresh_counts(sheet(spark, [(1, "one"), (2, "..."), (3, "three more")]), scratch_dir)
    assert [r[2] for r in counts_of(found)] == ["one", "three more", "more", "three"]
    again = spark.read.parquet(scratch_dir).where("load = 1 and kind = 'day'").select(F.dayofmonth("day")).collect()
    assert sorted(r[0] for r in again) == [2, 3]
    stopped = vocabulary.refresh_counts(sheet(spark, [(3, "three more")]), scratch_dir, ["More"])
    assert [r[2] for r in counts_of(stopped)] == ["one", "three"]


def test_jobs_share_one_store(spark, sf_dir, scratch_dir):
    for job in (vocabulary.review_vocabulary, vocabulary.review_term_index, vocabulary.review_count_vectors):
        assert job(spark, sf_dir, store=scratch_dir).count() == job(spark, sf_dir).count()
    assert [r[0] for r in spark.read.parquet(scratch_dir).select("load").distinct().collect()] == [0]
