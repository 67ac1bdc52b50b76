"""Dated review sheets: cleaning, day-frequency vocabulary with Porter
stems, PMI bigrams, a term index and per-day sparse count vectors.

Texts are read into words once: counts of words and adjacent pairs are stored
by day, only new or changed days are counted, and all other jobs draw on them.
Pairs are built inside each text with array functions, so none crosses into the
next text.  Only the distinct token set goes through the Python stemmer, as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.functions.porter import stem
from snaprank.operators.merge import number_rows
from snaprank.session import run_folder
from snaprank.sources.records import read_existing
from snaprank.sources.sinks import replace_partition, write_lines
from snaprank.sources.tables import Tables

TOKEN_PATTERN = r"[a-zA-Z]+(?:[-'][a-zA-Z]+)?"
HEADER = ("reviewText", "summary", "reviewTime")
MIN_DAYS = 10
TOP_BIGRAMS = 200


def sheet_rows(review_rows: DataFrame) -> DataFrame:
    """Rows of the sheets without empty rows and repeated header rows, with
    the review day parsed from 'M D, YYYY'."""
    t, s, r = F.col("review_text"), F.col("summary"), F.col("review_time")
    empty = t.isNull() & s.isNull() & r.isNull()
    header = (t == HEADER[0]) & (s == HEADER[1]) & (r == HEADER[2])
    kept = review_rows.where(~empty & ~F.coalesce(header, F.lit(False)))
    day = F.try_to_date(r, "M d, yyyy")
    return kept.select("sheet", "row_no", "review_text", "summary", day.alias("day")).where(
        F.col("day").isNotNull())


def tokens_of(text: Column, stop_words: Iterable[str] = ()) -> Column:
    """Lower-cased word tokens of a text, stop words removed, order kept.

    Tokens are matched on the text as written, then lower-cased together
    (joined by a space, which no token contains) to stay in generated code
    rather than a per-element lambda.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0))
    toks = F.when(F.size(found) > 0, F.split(F.lower(F.array_join(found, " ")), " ")).otherwise(found)
    stops = sorted({w.lower() for w in stop_words})
    if stops:
        toks = F.filter(toks, lambda w: ~w.isin(*stops))
    return toks


def with_tokens(rows: DataFrame, stop_words: Iterable[str] = ()) -> DataFrame:
    return rows.select("sheet", "row_no", "day", tokens_of(F.col("review_text"), stop_words).alias("tokens"))


def term_counts(texts: DataFrame) -> DataFrame:
    """Per day, kind ('word' or 'pair') and term: how often it occurs (`count`)
    and in how many texts (`texts`).

    Pairs are adjacent tokens of one text, joined by a space.  Each text is
    unfolded once into its terms and once into its distinct terms; both add up
    before the shuffle, so common terms cost no more than rare ones.
    """
    n = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("tokens", 1, n), F.slice("tokens", 2, n), lambda a, b: F.concat_ws(" ", a, b))
    both = texts.select("day", "tokens", pairs.alias("pairs"))
    groups = [F.struct(F.lit(kind).alias("kind"), F.lit(occurs).alias("occurs"), terms.alias("terms"))
              for kind, column in (("word", F.col("tokens")), ("pair", F.col("pairs")))
              for occurs, terms in ((True, column), (False, F.array_distinct(column)))]
    each = both.select("day", F.explode(F.array(*groups)).alias("g")).select(
        "day", "g.kind", "g.occurs", F.explode("g.terms").alias("term"))
    return each.groupBy("day", "kind", "term").agg(
        F.count_if("occurs").alias("count"), F.count_if(~F.col("occurs")).alias("texts"))


def day_digests(rows: DataFrame, stop_words: Iterable[str] = ()) -> DataFrame:
    """Per day, a digest of its texts in any order and of the stop words."""
    stops = F.lit(" ".join(sorted({w.lower() for w in stop_words})))
    total = F.sum(F.xxhash64(stops, "review_text").cast("decimal(20,0)"))
    return rows.groupBy("day").agg(F.concat_ws(":", F.count(F.lit(1)), total).alias("digest"))


def read_counts(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored counts that hold now, or None where nothing is stored.

    Besides its terms every day has one row of kind 'day', whose term is the
    digest of the texts that were counted.
    """
    stored = read_existing(spark, store)
    if stored is None:
        return None
    newest = stored.where(F.col("kind") == "day").groupBy("day").agg(F.max("load").alias("load"))
    return stored.join(newest, ["day", "load"], "left_semi")


def refresh_counts(rows: DataFrame, store: str, stop_words: Iterable[str] = ()) -> DataFrame:
    """Count the days of `rows` that are new or changed, add them to `store` and
    return all counts that hold now.

    A load adds one partition, whose days take the place of earlier counts of the
    same days; days that `rows` lacks stay.  `rows` holds whole days.  Loads into
    one store follow each other.
    """
    spark = rows.sparkSession
    days = day_digests(rows, stop_words)
    held = read_counts(spark, store)
    load = 0
    if held is not None:
        load = read_existing(spark, store).agg(F.max("load")).first()[0] + 1
        known = held.where(F.col("kind") == "day").select("day", F.col("term").alias("digest"))
        days = days.join(known, ["day", "digest"], "left_anti").checkpoint()
        if days.isEmpty():
            return held
        rows = rows.join(days, "day", "left_semi")
    marks = days.select("day", F.lit("day").alias("kind"), F.col("digest").alias("term"),
                        F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("texts"))
    replace_partition(term_counts(with_tokens(rows, stop_words)).unionByName(marks), store, {"load": str(load)})
    return read_counts(spark, store)


def _stem_batch(words: pd.Series) -> pd.Series:
    """Porter stems of a batch of distinct words."""
    return words.map(stem)


def porter_stem(words: Column) -> Column:
    """Column of Porter stems, computed in Arrow batches.

    The stemmer is a pure function, but it is declared non-deterministic so
    that the optimizer keeps it where it is written: otherwise filters on
    the stem (inferred not-null tests, length tests) are pushed below the
    `distinct` that precedes it and every token occurrence, not every
    distinct token, goes through Python.
    """
    return F.pandas_udf(_stem_batch, "string").asNondeterministic()(words)


def words_of(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("kind") == "word").withColumnRenamed("term", "token")


def token_stems(counts: DataFrame) -> DataFrame:
    """Every distinct token with its Porter stem.

    Jobs that need stems both for the vocabulary and for counting pass this
    one frame to both; the two joins then share one exchange, so each token
    goes through the Python stemmer once.
    """
    return words_of(counts).select("token").distinct().select("token", porter_stem(F.col("token")).alias("stem"))


def vocabulary(counts: DataFrame, stems: DataFrame | None = None) -> DataFrame:
    """Tokens found on between MIN_DAYS and half of all days (rounded up), with
    stems longer than two letters.  `stems` (token, stem), when given, supplies
    the stems; otherwise only the kept tokens are stemmed."""
    n_days = counts.where(F.col("kind") == "day").select(F.count(F.lit(1))).scalar()
    days = words_of(counts).groupBy("token").agg(F.count(F.lit(1)).alias("days"))
    kept = days.where((F.col("days") >= MIN_DAYS) & (F.col("days") <= F.ceil(n_days / 2)))
    if stems is None:
        stemmed = kept.withColumn("stem", porter_stem(F.col("token")))
    else:
        stemmed = kept.join(stems, "token")
    return stemmed.where(F.length("stem") > 2).select("token", "stem", "days")


def pmi_bigrams(counts: DataFrame, top: int = TOP_BIGRAMS, min_count: int = 1) -> DataFrame:
    """Top adjacent pairs by pointwise mutual information log2(c12 N / (c1 c2))."""
    words = words_of(counts).groupBy("token").agg(F.sum("count").alias("c"))
    total = words_of(counts).select(F.sum("count")).scalar()
    pairs = (counts.where(F.col("kind") == "pair").groupBy(F.col("term").alias("bigram"))
             .agg(F.sum("count").alias("pair_count")).where(F.col("pair_count") >= min_count)
             .withColumns({"w1": F.substring_index("bigram", " ", 1), "w2": F.substring_index("bigram", " ", -1)}))
    c1 = words.select(F.col("token").alias("w1"), F.col("c").alias("c1"))
    c2 = words.select(F.col("token").alias("w2"), F.col("c").alias("c2"))
    scored = pairs.join(c1, "w1").join(c2, "w2").select(
        "bigram", "pair_count",
        # In doubles: products of large counts overflow integers.
        F.log2(F.col("pair_count").cast("double") * total
               / (F.col("c1").cast("double") * F.col("c2"))).alias("pmi"))
    best = scored.orderBy(F.col("pmi").desc(), F.col("bigram").asc()).limit(top)
    # The window runs over the `top` rows kept by the limit only.
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("pmi").desc(), F.col("bigram").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "bigram", "pair_count", "pmi")


def term_index(vocab: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Distinct stems and bigrams numbered from 0 in code-point order."""
    terms = vocab.select(F.col("stem").alias("term")).unionByName(
        bigrams.select(F.col("bigram").alias("term"))).distinct()
    ordered = terms.orderBy("term")
    return number_rows(ordered, 0, "term_id").select(F.col("term_id").cast("int").alias("term_id"), "term")


def count_vectors(counts: DataFrame, index: DataFrame, stems: DataFrame | None = None) -> DataFrame:
    """Per day and indexed term, how often it occurs: stemmed unigrams whose
    stem is indexed and adjacent pairs that are indexed bigrams."""
    stems = token_stems(counts) if stems is None else stems
    uni = words_of(counts).join(stems, "token").select("day", F.col("stem").alias("term"), "count")
    bi = counts.where(F.col("kind") == "pair").select("day", "term", "count")
    hits = uni.unionByName(bi).join(index, "term")
    return hits.groupBy("day", "term_id").agg(F.sum("count").alias("count"))


def vector_lines(vectors: DataFrame) -> DataFrame:
    """One text line per day: 'yyyy-MM-dd,term_id:count,...' by term id."""
    per_day = vectors.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("term_id", "count"))).alias("v"))
    body = F.array_join(F.transform("v", lambda e: F.concat_ws(":", e["term_id"].cast("string"),
                                                               e["count"].cast("string"))), ",")
    return per_day.select(F.concat_ws(",", F.date_format("day", "yyyy-MM-dd"), body).alias("line"))


def index_lines(index: DataFrame) -> DataFrame:
    return index.select(F.concat_ws(":", "term", F.col("term_id").cast("string")).alias("line"))


def write_index(index: DataFrame, path: str) -> None:
    write_lines(index_lines(index), path)


def write_vectors(vectors: DataFrame, path: str) -> None:
    write_lines(vector_lines(vectors), path)


# ---------------------------------------------------------------- jobs


def _counts(spark: SparkSession, base_dir: str, stop_words: Iterable[str], store: str | None) -> DataFrame:
    """Counts at `store` (by default a new one), brought up to date with the sheets."""
    rows = sheet_rows(Tables(spark, base_dir).review_rows)
    return refresh_counts(rows, store or run_folder(spark, "review-counts"), stop_words)


def review_sheet_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean dated rows of all review sheets."""
    return sheet_rows(Tables(spark, base_dir).review_rows)


def review_day_term_counts(spark: SparkSession, base_dir: str, stop_words: Iterable[str] = (),
                           store: str | None = None) -> DataFrame:
    """Stored counts of words and adjacent pairs per day.  The jobs below draw on
    the same `store`, so between them a day's texts are read into words once."""
    return _counts(spark, base_dir, stop_words, store).where(F.col("kind") != "day").select(
        "day", "kind", "term", "count", "texts")


def review_vocabulary(spark: SparkSession, base_dir: str, stop_words: Iterable[str] = (),
                      store: str | None = None) -> DataFrame:
    """Day-frequency vocabulary with Porter stems."""
    return vocabulary(_counts(spark, base_dir, stop_words, store))


def review_pmi_bigrams(spark: SparkSession, base_dir: str, stop_words: Iterable[str] = (),
                       min_count: int = 1, store: str | None = None) -> DataFrame:
    """Top 200 adjacent pairs by PMI."""
    return pmi_bigrams(_counts(spark, base_dir, stop_words, store), TOP_BIGRAMS, min_count)


def review_term_index(spark: SparkSession, base_dir: str, stop_words: Iterable[str] = (),
                      min_count: int = 1, store: str | None = None) -> DataFrame:
    """Term ids for stems and top bigrams."""
    counts = _counts(spark, base_dir, stop_words, store)
    return term_index(vocabulary(counts), pmi_bigrams(counts, TOP_BIGRAMS, min_count))


def review_count_vectors(spark: SparkSession, base_dir: str, stop_words: Iterable[str] = (),
                         min_count: int = 1, store: str | None = None) -> DataFrame:
    """Per-day counts of indexed terms."""
    counts = _counts(spark, base_dir, stop_words, store)
    stems = token_stems(counts)
    index = term_index(vocabulary(counts, stems), pmi_bigrams(counts, TOP_BIGRAMS, min_count))
    return count_vectors(counts, index, stems)


# ------------------------------------------- equivalent SQL (DuckDB), for tests

_SHEET_ROWS = """
sheet AS (
  SELECT sheet, row_no, review_text, summary,
         try_strptime(review_time, '%m %d, %Y')::DATE AS day
  FROM review_rows
  WHERE NOT (review_text IS NULL AND summary IS NULL AND review_time IS NULL)
    AND NOT coalesce(review_text = 'reviewText' AND summary = 'summary' AND review_time = 'reviewTime', FALSE))"""

REVIEW_SHEET_UNION_SQL = f"""
WITH {_SHEET_ROWS}
SELECT sheet, row_no, review_text, summary, day FROM sheet WHERE day IS NOT NULL
"""

REVIEW_PMI_BIGRAMS_SQL = f"""
WITH {_SHEET_ROWS},
toks AS (
  SELECT sheet, row_no, lower(t.tok) AS tok, t.i
  FROM sheet, unnest(regexp_extract_all(coalesce(review_text, ''), '{TOKEN_PATTERN.replace("'", "''")}')) WITH ORDINALITY AS t(tok, i)
  WHERE day IS NOT NULL),
counts AS (SELECT tok, count(*) AS c FROM toks GROUP BY 1),
total AS (SELECT count(*) AS n FROM toks),
pairs AS (
  SELECT a.tok AS w1, b.tok AS w2, count(*) AS pair_count
  FROM toks a JOIN toks b ON a.sheet = b.sheet AND a.row_no = b.row_no AND b.i = a.i + 1
  GROUP BY 1, 2),
scored AS (
  SELECT w1 || ' ' || w2 AS bigram, pair_count,
         log2((pair_count * n)::DOUBLE / (c1.c * c2.c)::DOUBLE) AS pmi
  FROM pairs JOIN counts c1 ON c1.tok = w1 JOIN counts c2 ON c2.tok = w2, total)
SELECT row_number() OVER (ORDER BY pmi DESC, bigram)::INTEGER AS rank, bigram, pair_count, pmi
FROM scored ORDER BY pmi DESC, bigram LIMIT 200
"""

REVIEW_DAY_TERM_COUNTS_SQL = f"""
WITH {_SHEET_ROWS},
texts AS (
  SELECT row_number() OVER () AS t, day,
         list_transform(regexp_extract_all(coalesce(review_text, ''), '{TOKEN_PATTERN.replace("'", "''")}'), lambda x: lower(x)) AS toks
  FROM sheet WHERE day IS NOT NULL),
terms AS (
  SELECT t, day, 'word' AS kind, unnest(toks) AS term FROM texts
  UNION ALL
  SELECT t, day, 'pair', unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) FROM texts)
SELECT day, kind, term, count(*) AS count, count(DISTINCT t) AS texts FROM terms GROUP BY ALL
"""
