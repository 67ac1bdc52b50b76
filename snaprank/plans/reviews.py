"""Tagged review files: records, typed fields, clean markup-safe text, tag
inventory, and nested per-reviewer documents (XML).

A raw file is a sequence of records; every record starts at a line holding
a reviewer-id tag, and each field is a line `$<tag>.: value` whose value
runs to the next tag line.  Tag spellings vary (case, underscores), so tags
are matched after lower-casing and removing '_'.  Each file is one row and
all cutting happens inside that row with array functions: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.sinks import write_xml
from snaprank.sources.tables import Tables

# Field tags (lower-case, without '_') and the output column each fills.
FIELD_TAGS = {
    "reviewerid": "reviewer_id",
    "productid": "product_id",
    "reviewername": "reviewer_name",
    "helpful?": "helpful",
    "reviewdate": "review_date_text",
    "reviewsummary": "summary",
    "reviewtext": "review_text",
}

_TAG_LINE = r"\$[^.:\s]+\.:"
# A reviewer-id tag in any spelling: letters of 'reviewerid' with optional '_'.
_REVIEWER_TAG = r"(?i)\$_*" + "".join(f"{ch}_*" for ch in "reviewerid") + r"\.:"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _field(segments: Column, tag: str) -> Column:
    """Value of the first segment whose normalised tag equals `tag`."""
    def norm(seg: Column) -> Column:
        return F.regexp_replace(F.lower(F.regexp_extract(seg, r"^\$([^.:\s]+)\.:", 1)), "_", "")
    hits = F.filter(segments, lambda s: norm(s) == F.lit(tag))
    return _strip(F.regexp_replace(F.get(hits, 0), r"^\$[^.:\s]+\.:", ""))


def parse_records(files: DataFrame) -> DataFrame:
    """One typed row per review record of each file."""
    pieces = F.split(F.col("body"), r"\n(?=" + _REVIEWER_TAG + ")")
    records = F.filter(pieces, lambda p: p.rlike("^" + _REVIEWER_TAG))
    exploded = files.select("file_name", F.posexplode(records).alias("pos", "record"))
    segments = F.split(F.col("record"), r"\n(?=" + _TAG_LINE + ")")
    fields = exploded.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("record_no"),
        *[_field(segments, tag).alias(col) for tag, col in FIELD_TAGS.items()])
    helpful = r"^\[\s*([0-9]+)\s*,\s*([0-9]+)\s*\]$"
    return fields.select(
        "file_name", "record_no", "reviewer_id", "product_id", "reviewer_name",
        F.when(F.col("helpful").rlike(helpful), F.regexp_extract("helpful", helpful, 1))
        .cast("int").alias("helpful_yes"),
        F.when(F.col("helpful").rlike(helpful), F.regexp_extract("helpful", helpful, 2))
        .cast("int").alias("helpful_total"),
        F.try_to_date(F.col("review_date_text"), "M d, yyyy").alias("review_date"),
        "summary", "review_text")


def clean_text(text: Column) -> Column:
    """Markup-safe review text: drop '&#27;' and control characters (newline
    kept), join paragraphs with '. ', escape '&' and "'", 'nan' -> 'NAN'."""
    t = F.regexp_replace(text, "&#27;", "")
    t = F.regexp_replace(t, r"[\x00-\x09\x0B-\x1F\x7F-\x9F]", "")
    t = F.regexp_replace(t, r"\s*\n\s*\n\s*", ". ")
    t = F.regexp_replace(t, "&", "&amp;")
    t = F.regexp_replace(t, "'", "&apos;")
    return F.when(t == "nan", F.lit("NAN")).otherwise(t)


def tag_inventory(files: DataFrame) -> DataFrame:
    """Distinct tag spellings with their number of occurrences."""
    tags = files.select(F.explode(F.regexp_extract_all("body", F.lit(r"(?m)^\$([^.:\s]+)\.:"), F.lit(1)))
                        .alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def reviews_per_user(records: DataFrame) -> DataFrame:
    """Per reviewer: last known name, latest review date and all reviews in
    record order (file, record number)."""
    rec = records.withColumn("clean_text", clean_text(F.col("review_text")))
    review = F.struct(
        F.col("file_name").alias("_f"), F.col("record_no").alias("_r"), "product_id", "review_date",
        "helpful_yes", "helpful_total", "summary", "clean_text")
    per = rec.groupBy("reviewer_id").agg(
        F.max(F.when(F.col("reviewer_name").isNotNull(),
                     F.struct("file_name", "record_no", "reviewer_name"))).alias("_name"),
        F.max("review_date").alias("latest_review_date"),
        F.array_sort(F.collect_list(review)).alias("_reviews"))
    reviews = F.transform("_reviews", lambda r: F.struct(
        r["product_id"].alias("product_id"), r["review_date"].alias("review_date"),
        r["helpful_yes"].alias("helpful_yes"), r["helpful_total"].alias("helpful_total"),
        r["summary"].alias("summary"), r["clean_text"].alias("clean_text")))
    return per.select("reviewer_id", F.col("_name.reviewer_name").alias("reviewer_name"),
                      "latest_review_date", reviews.alias("reviews"))


def write_users_xml(users: DataFrame, path: str) -> None:
    """`<users><user name="..."><reviewer_name/>...<reviews><review>...` files.

    The writer escapes texts itself, so what `clean_text` escaped is undone."""
    plain = F.transform("reviews", lambda r: r.withField("clean_text", F.replace(
        F.replace(r["clean_text"], F.lit("&apos;"), F.lit("'")), F.lit("&amp;"), F.lit("&"))))
    shaped = users.select(
        F.col("reviewer_id").alias("_name"), "reviewer_name", "latest_review_date",
        F.struct(plain.alias("review")).alias("reviews"))
    write_xml(shaped, path, row_tag="user", root_tag="users")


# ---------------------------------------------------------------- jobs


def review_file_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed review records of all raw review files."""
    return parse_records(Tables(spark, base_dir).review_files)


def review_text_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markup-safe text of every review record."""
    rec = parse_records(Tables(spark, base_dir).review_files)
    return rec.select("file_name", "record_no", clean_text(F.col("review_text")).alias("clean_text"))


def review_tag_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag spellings used in the raw files."""
    return tag_inventory(Tables(spark, base_dir).review_files)


def reviews_per_user_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-reviewer nested documents (written as XML by `write_users_xml`)."""
    return reviews_per_user(parse_records(Tables(spark, base_dir).review_files))


REVIEW_TAG_INVENTORY_SQL = """
SELECT tag, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(body, '(?m)^\\$([^.:\\s]+)\\.:', 1)) AS tag FROM review_files)
GROUP BY 1
"""
