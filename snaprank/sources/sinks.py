"""Writers: day-partitioned tables, board tables, text lines, CSV, XML, JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                     fmt: str = "parquet") -> None:
    """Write `df` partitioned by `partition_cols`, replacing only the partitions
    present in `df` (dynamic partition overwrite); other days stay untouched,
    and rerunning the same day gives the same table.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .format(fmt)
     .save(path))


def replace_partition(df: DataFrame, path: str, partition: Mapping[str, str]) -> None:
    """Replace one partition of the Parquet table at `path` by `df`, also by nothing.

    `partition` names its columns and their values.  Files take the place of the
    old ones once all are written.  Without rows there is none to do so; then an
    empty file does, which also keeps the table readable.
    """
    written = Observation()
    rows = df.withColumns({name: F.lit(value) for name, value in partition.items()})
    write_partitions(rows.observe(written, F.count(F.lit(1)).alias("rows")), path, list(partition))
    if not written.get["rows"]:
        place = "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in partition.items())])
        df.limit(0).write.mode("overwrite").parquet(place)


def write_board(df: DataFrame, path: str, job: str, day: str) -> None:
    """Store all boards that `job` (for example "product_week") made for `day`.

    They replace the job's earlier ones of that day as a whole, so a board that
    has become empty goes; other jobs and days stay.
    """
    replace_partition(df, path, {"job": job, "run_day": day})


# Whole-output writers never delete what is already at the target: they
# write into a new folder and fail if it exists.  Only the partition writer
# above replaces data, and only the partitions present in the batch.
NEW_ONLY = "errorifexists"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a complete table into a new folder."""
    df.write.mode(NEW_ONLY).format(fmt).save(path)


def write_lines(df: DataFrame, path: str, line: str = "line") -> None:
    """Write one text line per row from column `line` into a new folder."""
    df.select(F.col(line).alias("value")).write.mode(NEW_ONLY).text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header row, into a new folder."""
    df.write.mode(NEW_ONLY).option("header", True).csv(path)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str) -> None:
    """Nested rows as XML with the built-in XML data source, into a new folder."""
    (df.write.mode(NEW_ONLY).format("xml")
     .option("rowTag", row_tag).option("rootTag", root_tag).save(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000) -> None:
    """Append rows to a relational table through a caller-supplied connection.

    The table is created by the JDBC writer when absent.
    """
    writer = (df.write.mode("append").format("jdbc")
              .option("url", url).option("dbtable", table).option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
