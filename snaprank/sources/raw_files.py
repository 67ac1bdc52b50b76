"""Readers for folders of raw text: whole files and exported sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quotes are doubled inside quoted values, so line breaks, commas, backslashes
# and outer white space are ordinary characters of a value.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": "", "encoding": "UTF-8"}


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text file: file_name and body.

    A file is named by its folder `file_name=...`, where there is one.
    """
    files = spark.read.text(folder, wholetext=True)
    name = F.col("file_name") if "file_name" in files.columns else F.col("_metadata.file_name")
    return files.select(name.cast("string").alias("file_name"), F.col("value").alias("body"))


def read_csv_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All CSV files of a folder together, each with its header; values come back
    character for character, and empty ones as null.  `schema` may name columns
    that stand in the folders' names."""
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)
    return rows.select(*(F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in rows.dtypes))


def write_csv_files(df: DataFrame, folder: str, *by: str) -> None:
    """Write `df` into a new folder so that `read_csv_files` gives back every character."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}
    df.write.mode("errorifexists").options(**options, quoteAll=True).partitionBy(*by).csv(folder)
