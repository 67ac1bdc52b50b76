import glob
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snaprank.plans import search_export
from snaprank.sources import bulk_files

DAY = "20240330"


def creators(spark, rows):
    return search_export.documents("creators", spark.createDataFrame(rows, "creator_id long, label string, influence double"))


def test_text_comes_back_and_a_rerun_replaces_the_day(spark, scratch_dir):
    # Made-up labels with everything that could break a line or its quoting.
    labels = ['a "b" \\ c', 'x\n{"update":1}\r\n', "\t 𠮷 \x00é", "null", "", " "]
    rows = [(i, label, 0.1 * i) for i, label in enumerate(labels)] + [(90, None, 1e-17), (91, None, None)]
    found = search_export.export([creators(spark, rows)], scratch_dir, DAY)
    assert sorted((int(r.id), r.label, r.influence) for r in found.collect()) == rows[:-1]
    other = search_export.export([creators(spark, rows[:1])], scratch_dir, "20240331")
    again = search_export.export([creators(spark, rows[2:4])], scratch_dir, DAY)
    assert sorted(r.label for r in again.collect()) == sorted(labels[2:4])
    assert other.count() == 1
    assert search_export.export([creators(spark, rows[-1:])], scratch_dir, DAY).count() == 0


def test_files_keep_both_limits(spark, scratch_dir):
    short = spark.range(25000).select(F.lit("videos").alias("index_name"), F.col("id").cast("string"), F.struct(F.lit(1).alias("n")).alias("fields"))
    long = short.where("id < 300").withColumn("fields", F.struct(F.repeat(F.lit("é"), 5000).alias("t")))
    for day, documents in (("1", short.coalesce(1)), ("2", long.coalesce(1))):
        bulk_files.write_bulk(documents, scratch_dir, day)
        files = glob.glob(f"{scratch_dir}/{day}/*/*.ndjson")
        assert len(files) == 3
        lines = [open(name, encoding="utf-8").read().splitlines() for name in files]
        assert max(map(len, lines)) <= 2 * 10_000 and max(map(os.path.getsize, files)) <= 1_048_576
        assert len({json.loads(line)["update"]["_id"] for part in lines for line in part[::2]}) == documents.count()


def test_a_failed_export_leaves_the_earlier_one(spark, scratch_dir):
    search_export.export([creators(spark, [(1, "a", None)])], scratch_dir, DAY)
    files = set(glob.glob(f"{scratch_dir}/**/*.ndjson", recursive=True))
    broken = creators(spark, [(2, "b", None), (3, "c" * 1_100_000, None)]).repartition(2)
    with pytest.raises(PySparkException):
        bulk_files.write_bulk(broken, scratch_dir, DAY)
    found = bulk_files.read_bulk(spark, scratch_dir, DAY, "label: string")
    assert [(r.id, r.label) for r in found.collect()] == [("1", "a")]
    assert set(glob.glob(f"{scratch_dir}/**/*.ndjson", recursive=True)) == files


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_export_holds_every_result(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for name, job in search_export.INDEXES.items():
        for row in job(spark, folder, DAY).collect():
            key, *values = row
            held = {c: v for c, v in zip(row.__fields__[1:], values) if v is not None}
            if held:
                want[name, str(key)] = held
    found = search_export.search_index_export(spark, folder).collect()
    assert len(found) == len(want)
    for row in found:
        assert {c: row[c] for c in search_export.FIELDS if row[c] is not None} == want[row.index_name, row.id]
