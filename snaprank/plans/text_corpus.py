"""One typed corpus table from raw text sources: tagged review files, exported
review sheets and labelled abstracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.text import null_if_empty
from snaprank.plans.reviews import parse_records
from snaprank.plans.vocabulary import sheet_rows
from snaprank.sources.raw_files import read_csv_files, read_whole_files
from snaprank.sources.sinks import write_table

COLUMNS = {"source": "string", "part": "string", "record_no": "long", "day": "date", "summary": "string", "text": "string",
           "label": "string"}
SHEET_FILE = "row_no long, reviewText string, summary string, reviewTime string, sheet string"
ABSTRACT_FILE = "abstract_id long, split string, abstract string, label string"


def corpus_rows(rows: DataFrame, source: str, **columns: str) -> DataFrame:
    """`rows` in the columns of the corpus; those that a source doesn't have are null."""
    def typed(name: str, kind: str) -> Column:
        value = F.col(columns[name]) if name in columns else F.lit(None)
        return (null_if_empty(value) if name in columns and kind == "string" else value).cast(kind).alias(name)

    return rows.select(F.lit(source).alias("source"), *(typed(n, k) for n, k in COLUMNS.items() if n != "source"))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the raw files below `folder`: review files in `reviews`, the
    sheets' CSV files in `sheets`, and those of the abstracts in `abstracts`."""
    reviews = parse_records(read_whole_files(spark, f"{folder}/reviews"))
    sheets = sheet_rows(read_csv_files(spark, f"{folder}/sheets", SHEET_FILE)
                        .withColumnsRenamed({"reviewText": "review_text", "reviewTime": "review_time"}))
    abstracts = read_csv_files(spark, f"{folder}/abstracts", ABSTRACT_FILE)
    return reduce(DataFrame.unionByName, [
        corpus_rows(reviews, "review", part="file_name", record_no="record_no", day="review_date", summary="summary", text="review_text"),
        corpus_rows(sheets, "sheet", part="sheet", record_no="row_no", day="day", summary="summary", text="review_text"),
        corpus_rows(abstracts, "abstract", part="split", record_no="abstract_id", text="abstract", label="label")])


def import_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the corpus of `folder` to the new table `table` and return it."""
    write_table(read_corpus(spark, folder), table)
    return spark.read.parquet(table)
