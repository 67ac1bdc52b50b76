"""Bulk update files for search indexes.

A file holds entries of two lines: the record to update, then the fields to change.
An export is a folder of such files; it counts only once all are written, and then
takes the place of the day's earlier one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

MAX_ENTRIES = 10_000
MAX_BYTES = 1_048_576


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(path)


def write_text(path: str, text: str) -> None:
    system, place = file_system(path)
    with system.open_output_stream(place) as out:
        out.write(text.encode())


@dataclass
class Written(WriterCommitMessage):
    """Names of the files that a task finished."""

    names: list[str] = field(default_factory=list)


class BulkWriter(DataSourceArrowWriter):
    """Writes entries to files within both limits and publishes all files or none."""

    def __init__(self, folder: str):
        self.folder = folder
        self.run = uuid.uuid4().hex

    def write(self, iterator: Iterator[RecordBatch]) -> Written:
        done, held, size = Written(), [], 0
        try:
            for batch in iterator:
                for entry in batch.column(0).to_pylist():
                    data = entry.encode() + b"\n"
                    if len(data) > MAX_BYTES:
                        raise ValueError(f"an entry of {len(data)} bytes fits no file: {entry[:200]}")
                    if len(held) == MAX_ENTRIES or size + len(data) > MAX_BYTES:
                        self.finish(done, held)
                        held, size = [], 0
                    held.append(data)
                    size += len(data)
            if held:
                self.finish(done, held)
        except BaseException:
            self.remove(done)
            raise
        return done

    def finish(self, done: Written, entries: list[bytes]) -> None:
        name = f"{uuid.uuid4().hex}.ndjson"
        system, folder = file_system(f"{self.folder}/{self.run}")
        system.create_dir(folder)
        done.names.append(name)
        with system.open_output_stream(f"{folder}/{name}") as out:
            out.write(b"".join(entries))

    def remove(self, done: Written) -> None:
        """Remove the files that a task of this run made."""
        system, folder = file_system(f"{self.folder}/{self.run}")
        for name in done.names:
            if system.get_file_info(f"{folder}/{name}").is_file:
                system.delete_file(f"{folder}/{name}")

    def commit(self, messages: list[Written | None]) -> None:
        """List the finished files, then point to the list in one step."""
        system, folder = file_system(self.folder)
        system.create_dir(f"{folder}/{self.run}")  # also when there is nothing to hold
        names = [name for message in messages if message for name in message.names]
        write_text(f"{self.folder}/{self.run}.files", "".join(f"{name}\n" for name in names))
        write_text(f"{self.folder}/{self.run}.new", self.run)
        system.move(f"{folder}/{self.run}.new", f"{folder}/published")

    def abort(self, messages: list[Written | None]) -> None:
        for message in messages:
            if message:
                self.remove(message)


class BulkFiles(DataSource):
    """Sink `bulk_files`: one string column of entries, written below the option `path`."""

    @classmethod
    def name(cls) -> str:
        return "bulk_files"

    def writer(self, schema: StructType, overwrite: bool) -> BulkWriter:
        return BulkWriter(self.options["path"])


def write_bulk(documents: DataFrame, path: str, day: str) -> None:
    """Publish `documents` (index_name, id, fields) as the export of `day`.

    `fields` is a struct; only those with a value are written, so an update never
    blanks one, and a record without any is left out.  Files of replaced exports
    stay until the folder's owner clears them.
    """
    target = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"), F.col("id").alias("_id")).alias("update")))
    found = documents.withColumn("doc", F.to_json("fields")).where(F.col("doc") != "{}")
    entry = F.concat(target, F.lit('\n{"doc":'), "doc", F.lit(',"doc_as_upsert":true}'))
    documents.sparkSession.dataSource.register(BulkFiles)
    found.select(entry.alias("entry")).write.format("bulk_files").mode("append").option("path", f"{path}/{day}").save()


def read_bulk(spark: SparkSession, path: str, day: str, fields: str) -> DataFrame:
    """The published documents of `day`: index_name, id, `fields` as declared, file."""
    folder = f"{path}/{day}"
    run = spark.read.text(f"{folder}/published").first()[0]
    names = spark.read.text(f"{folder}/{run}.files").withColumnRenamed("value", "file")
    files = (spark.read.text(f"{folder}/{run}", wholetext=True)
             .select("value", F.col("_metadata.file_name").alias("file")).join(names, "file", "left_semi"))
    # Line ends within a text are escaped, so only entries start like this.
    entries = files.select("file", F.explode(F.split("value", r'\n(?=\{"update":)')).alias("entry"))
    target = F.from_json(F.split_part("entry", F.lit("\n"), F.lit(1)), "update struct<_index string, _id string>")["update"]
    doc = F.from_json(F.split_part("entry", F.lit("\n"), F.lit(2)), f"doc struct<{fields}>")["doc"]
    return entries.select(target.alias("t"), doc.alias("doc"), "file").select(
        F.col("t._index").alias("index_name"), F.col("t._id").alias("id"), "doc.*", "file")
