"""Art-gallery agency schema: constraint checks, history maintenance, money
columns and report queries.

Table shapes (all DataFrames; money as decimals):
  artist   (artist_code, given_name, family_name, phone, state)
  artwork  (artist_code, artwork_no, title, min_payment, submitted)
  gallery  (gallery_id, name, sale_percent, phone)
  display  (display_id, artist_code, artwork_no, gallery_id, start_date, end_date)
  status   (aws_id, artist_code, artwork_no, status_time, action, gallery_id)
  sale     (sale_id, display_id, customer_id, artist_code, artwork_no, gallery_id, sale_price)
  customer (customer_id)
  exhibition (exhibition_code, artist_code, artwork_no, gallery_id, theme)
  student  (studid, first_name, last_name, address, phone, email, dob)
  enrolment(studid, unitcode, unitname, year, semester, mark, grade)
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaprank.operators.checks import (domain_violations, foreign_key_violations, primary_key_violations,
                                       unique_violations)
from snaprank.operators.merge import number_rows

# Allowed status action codes.
STATUS_ACTIONS = ["G", "R", "S", "T", "W"]
# State codes and their names used in artist reports.
STATE_NAMES = {"VIC": "Victoria", "NSW": "New South Wales", "WA": "Western Australia"}
AGENCY_SHARE = Decimal("0.2")


def key_checks(artist: DataFrame, artwork: DataFrame, display: DataFrame, status: DataFrame,
               gallery: DataFrame, sale: DataFrame, customer: DataFrame) -> DataFrame:
    """Primary-key, unique and not-null violations of every table."""
    parts = [
        primary_key_violations(artist, "artist", "artist_pk", ["artist_code"]),
        primary_key_violations(artwork, "artwork", "artwork_pk", ["artwork_no", "artist_code"]),
        unique_violations(artwork, "artwork", "artwork_title_uq", ["artist_code", "title"]),
        primary_key_violations(display, "display", "display_pk", ["display_id"]),
        unique_violations(display, "display", "display_start_uq", ["start_date", "artist_code", "artwork_no"]),
        unique_violations(status, "status", "status_time_uq", ["status_time", "artist_code", "artwork_no"]),
        primary_key_violations(gallery, "gallery", "gallery_pk", ["gallery_id"]),
        unique_violations(gallery, "gallery", "gallery_phone_uq", ["phone"]),
        primary_key_violations(sale, "sale", "sale_pk", ["sale_id"]),
        unique_violations(sale, "sale", "sale_display_uq", ["display_id"]),
        primary_key_violations(customer, "customer", "customer_pk", ["customer_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_checks(artist: DataFrame, artwork: DataFrame, display: DataFrame, status: DataFrame,
                       gallery: DataFrame, sale: DataFrame, customer: DataFrame) -> DataFrame:
    """Child rows whose referenced parent row does not exist."""
    art_key = ["artist_code", "artwork_no"]
    parts = [
        foreign_key_violations(artwork, artist, "artwork", "artwork_artist_fk", ["artist_code"], ["artist_code"]),
        foreign_key_violations(display, artwork, "display", "display_artwork_fk", art_key, art_key),
        foreign_key_violations(display, gallery, "display", "display_gallery_fk", ["gallery_id"], ["gallery_id"]),
        foreign_key_violations(status, artwork, "status", "status_artwork_fk", art_key, art_key),
        foreign_key_violations(status, gallery, "status", "status_gallery_fk", ["gallery_id"], ["gallery_id"]),
        foreign_key_violations(sale, display, "sale", "sale_display_fk", ["display_id"], ["display_id"]),
        foreign_key_violations(sale, customer, "sale", "sale_customer_fk", ["customer_id"], ["customer_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exhibition_checks(exhibition: DataFrame, artwork: DataFrame, gallery: DataFrame,
                      themes: Sequence[str] = ("A", "M", "O")) -> DataFrame:
    """Violations of the exhibition table's key, references and themes: one row
    per constraint and violating key.  A missing gallery or theme violates too."""
    key, art = ["exhibition_code", "artist_code", "artwork_no"], ["artwork_no", "artist_code"]

    def missing_or(found: DataFrame, name: str, column: str) -> DataFrame:
        none = exhibition.where(F.col(column).isNull()).groupBy().agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 0")
        return found.select("constraint_name", "key_value", "row_count").union(
            none.select(F.lit(name), F.lit("null"), "row_count"))

    other = (domain_violations(exhibition, "theme", themes).groupBy(F.col("theme").alias("key_value"))
             .agg(F.count(F.lit(1)).alias("row_count")).withColumn("constraint_name", F.lit("chk_exhibition")))
    columns = ["constraint_name", "key_value", "row_count"]
    return (primary_key_violations(exhibition, "exhibition", "exhibition_pk", key).select(columns)
            .union(foreign_key_violations(exhibition, artwork, "exhibition", "exhibition_artwork", art, art).select(columns))
            .union(missing_or(foreign_key_violations(exhibition, gallery, "exhibition", "exhibition_gallery", ["gallery_id"],
                                                     ["gallery_id"]), "exhibition_gallery", "gallery_id"))
            .union(missing_or(other, "chk_exhibition", "theme")))


def action_checks(status: DataFrame) -> DataFrame:
    """Status rows whose action code is outside the allowed set."""
    return domain_violations(status, "action", STATUS_ACTIONS).select("aws_id", "action")


def append_with_sequence(history: DataFrame, new_rows: DataFrame, start: int = 300) -> DataFrame:
    """Append `new_rows` to `history`, numbering them from `start` upward."""
    numbered = number_rows(new_rows.drop("aws_id"), start, "aws_id")
    return history.unionByName(numbered.select(*history.columns))


def current_status(status: DataFrame) -> DataFrame:
    """Latest status row per artwork: latest time, then larger id, then the
    smaller action code (a single character; a missing code sorts last)."""
    action_rank = F.coalesce(-F.ascii(F.col("action")), F.lit(-(1 << 30)))
    best = status.groupBy("artist_code", "artwork_no").agg(F.max(F.struct(
        F.col("status_time"), F.col("aws_id"), action_rank.alias("_a"), F.col("action"),
        F.col("gallery_id"))).alias("s"))
    return best.select("artist_code", "artwork_no", F.col("s.status_time").alias("status_time"),
                       F.col("s.action").alias("action"), F.col("s.gallery_id").alias("gallery_id"))


def times_bought(customer: DataFrame, sale: DataFrame) -> DataFrame:
    """Sales per customer, zero for customers without one."""
    counts = sale.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("times_bought"))
    return customer.select("customer_id").join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("times_bought", F.lit(0)).cast("long").alias("times_bought"))


def with_money(sale: DataFrame, gallery: DataFrame) -> DataFrame:
    """`sale` with the agency commission, gallery commission and artist payment
    of each (decimal arithmetic, half-up rounding to cents)."""
    pct = gallery.groupBy("gallery_id").agg(F.max("sale_percent").alias("sale_percent"))
    price = F.col("sale_price")
    agency = F.round(price * F.lit(AGENCY_SHARE), 2).cast("decimal(12,2)")
    gallery_cut = F.round(price * F.lit(Decimal("0.01")) * F.col("sale_percent"), 2).cast("decimal(12,2)")
    joined = sale.join(pct, "gallery_id", "left")
    return joined.withColumns({
        "sale_price": price.cast("decimal(12,2)"), "agency_commission": agency, "gallery_commission": gallery_cut,
        "artist_payment": (price - agency - gallery_cut).cast("decimal(12,2)")}).drop("sale_percent")


def money_split(sale: DataFrame, gallery: DataFrame) -> DataFrame:
    """Who gets which part of each sale's price."""
    return with_money(sale, gallery).select("sale_id", "sale_price", "agency_commission", "gallery_commission", "artist_payment")


def payment_statement(sale: DataFrame, gallery: DataFrame) -> DataFrame:
    """What each artist is owed: one column per gallery, named by its id, and a total.

    The columns follow the gallery table, so a new gallery adds one; a payment
    that is not known, as its gallery isn't, adds nothing.
    """
    ids = [r[0] for r in gallery.select("gallery_id").distinct().orderBy("gallery_id").collect()]
    owed = (with_money(sale, gallery).where(F.col("artwork_no").isNotNull())
            .groupBy("artist_code").pivot("gallery_id", ids).agg(F.sum("artist_payment")))
    parts = [F.coalesce(F.col(f"`{i}`"), F.lit(Decimal("0.00"))).cast("decimal(22,2)") for i in ids]
    return owed.select("artist_code", *(p.alias(f"gallery_{i}") for p, i in zip(parts, ids)),
                       sum(parts, F.lit(Decimal("0.00"))).cast("decimal(22,2)").alias("total"))


def state_name(code: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, v in STATE_NAMES.items():
        expr = F.when(code == k, F.lit(v)).otherwise(expr)
    return expr


def display_name(given: Column, family: Column) -> Column:
    """Given name alone, family name alone, or 'family given'."""
    return (F.when(family.isNull(), given).when(given.isNull(), family)
            .otherwise(F.concat(family, F.lit(" "), given)))


def artists_missing_contact(artist: DataFrame, states: Sequence[str] = ("VIC", "NSC", "WA")) -> DataFrame:
    """Artists in `states` lacking a given name, family name or phone, ordered
    by display name.  The default state list is the report's own list, typo
    included, so artists of NSW never qualify."""
    missing = F.col("given_name").isNull() | F.col("family_name").isNull() | F.col("phone").isNull()
    rows = artist.where(F.col("state").isin(*states) & missing)
    return rows.select("artist_code", display_name(F.col("given_name"), F.col("family_name")).alias("artist_name"),
                       state_name(F.col("state")).alias("artist_state")).orderBy("artist_name", "artist_code")


def full_name(family: Column, given: Column) -> Column:
    """'family given' with a missing part read as empty text."""
    return F.concat(F.coalesce(family, F.lit("")), F.lit(" "), F.coalesce(given, F.lit("")))


def short_returns(status: DataFrame, artwork: DataFrame, artist: DataFrame, max_days: int = 120) -> DataFrame:
    """Artworks returned ('R' without a gallery) within `max_days` whole days
    of submission, ordered by artist, then days descending."""
    returns = status.where((F.col("action") == "R") & F.col("gallery_id").isNull())
    joined = (returns.join(artwork, ["artist_code", "artwork_no"])
              .join(artist.select("artist_code", "given_name", "family_name"), "artist_code"))
    days = F.expr("timestampdiff(DAY, submitted, status_time)")
    rows = joined.select("artist_code", full_name(F.col("family_name"), F.col("given_name")).alias("artist_name"),
                         "artwork_no", F.col("title").alias("artwork_title"), "min_payment",
                         days.cast("long").alias("days_with_agency"))
    return rows.where(F.col("days_with_agency") < max_days).orderBy(
        "artist_code", F.col("days_with_agency").desc())


def short_displays(display: DataFrame, artwork: DataFrame, gallery: DataFrame, max_days: int = 13) -> DataFrame:
    """Displays that lasted fewer than `max_days` days (open displays excluded)."""
    days = F.datediff("end_date", "start_date")
    rows = (display.where(F.col("end_date").isNotNull())
            .join(artwork.select("artist_code", "artwork_no", "title"), ["artist_code", "artwork_no"])
            .join(gallery.select("gallery_id", "name"), "gallery_id"))
    return rows.where(days < max_days).select(
        "artist_code", "artwork_no", F.col("title").alias("artwork_title"), "gallery_id",
        F.col("name").alias("gallery_name"), F.col("start_date").alias("display_start"),
        days.cast("long").alias("days_in_gallery"))


def rare_movement_artworks(status: DataFrame, artwork: DataFrame) -> DataFrame:
    """Artworks moved in transit ('T') fewer times than the average artwork
    that moved at all, ordered by movements."""
    moves = status.where(F.col("action") == "T").groupBy("artist_code", "artwork_no").agg(
        F.count(F.lit(1)).alias("movements"))
    average = moves.select(F.avg("movements")).scalar()
    rows = moves.where(F.col("movements") < average).join(
        artwork.select("artist_code", "artwork_no", F.col("title").alias("artwork_title")),
        ["artist_code", "artwork_no"])
    return rows.select("artist_code", "artwork_no", "artwork_title", "movements").orderBy(
        "movements", "artist_code", "artwork_no")


def min_price_estimate(status: DataFrame, artwork: DataFrame, gallery: DataFrame,
                       gallery_ids: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Minimum sale price per gallery that covers each shown artwork's
    minimum payment after agency and gallery commissions."""
    shown = artwork.join(status.where(F.col("action") == "G").select("artist_code", "artwork_no"),
                         ["artist_code", "artwork_no"], "left_semi")
    ests = []
    for g in gallery_ids:
        pct = gallery.where(F.col("gallery_id") == g).select(F.max("sale_percent")).scalar()
        share = F.lit(Decimal(1)) - F.lit(AGENCY_SHARE) - F.lit(Decimal("0.01")) * pct
        ests.append(F.round(F.col("min_payment") / share, 0).cast("long").alias(f"est_gallery_{g}"))
    return shown.select("artist_code", F.col("title").alias("artwork_title"), *ests).distinct().orderBy(
        "artist_code", "artwork_title")


def markup_report(sale: DataFrame, artwork: DataFrame, artist: DataFrame) -> DataFrame:
    """Per sale, percent of price above the artwork's minimum payment, and a
    footer row with the average of the per-sale percentages (each rounded to
    one decimal, the average rounded to one decimal)."""
    rows = (sale.join(artwork.select("artist_code", "artwork_no", "title", "min_payment"),
                      ["artist_code", "artwork_no"])
            .join(artist.select("artist_code", "given_name", "family_name"), "artist_code"))
    pct = F.when(F.col("min_payment") != 0, F.round(
        (F.col("sale_price") - F.col("min_payment")) / F.col("min_payment") * 100, 2))
    detail = rows.select(
        F.lit("sale").alias("row_kind"), "artist_code",
        full_name(F.col("family_name"), F.col("given_name")).alias("artist_full_name"),
        F.col("title").alias("artwork_title"), "gallery_id", F.col("sale_price").cast("decimal(12,2)").alias("sale_price"),
        pct.alias("pct"))
    footer = detail.where(F.col("pct").isNotNull()).agg(
        F.round(F.sum(F.round("pct", 1)) / F.count(F.lit(1)), 1).alias("pct")).select(
        F.lit("average").alias("row_kind"), F.lit(None).cast("long").alias("artist_code"),
        F.lit(None).cast("string").alias("artist_full_name"), F.lit(None).cast("string").alias("artwork_title"),
        F.lit(None).cast("long").alias("gallery_id"), F.lit(None).cast("decimal(12,2)").alias("sale_price"), "pct")
    both = detail.unionByName(footer)
    return both.select("row_kind", "artist_code", "artist_full_name", "artwork_title", "gallery_id", "sale_price",
                       F.col("pct").cast("double").alias("pct_above_min"))


def student_documents(student: DataFrame, enrolment: DataFrame) -> DataFrame:
    """One JSON document per enrolled student: contact details and the list
    of enrolments.  Missing values are written as JSON null."""
    units = enrolment.groupBy("studid").agg(F.collect_list(F.struct(
        "unitcode", "unitname", F.col("year").cast("string").alias("year"), "semester", "mark", "grade"
    )).alias("enrolmentInfo"))
    doc = F.struct(
        F.col("studid").alias("_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        F.struct(F.col("address").alias("address"), F.rtrim(F.col("phone")).alias("phone"),
                 F.col("email").alias("email")).alias("contactInfo"),
        F.date_format("dob", "dd-MM-yyyy").alias("dob"),
        F.col("enrolmentInfo"))
    return student.join(units, "studid").select(
        "studid", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc")).orderBy("studid")
