"""Audience profiles and per-entity aggregates: who follows or comments,
when comments arrive, what each product's promoting videos reach, and
engagement totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.calendar import age_bucket, age_on, birth_date, constellation
from snaprank.functions.dates import add_days, as_date, latest_date
from snaprank.functions.text import distinct_pieces, non_empty
from snaprank.operators.boards import rank_within
from snaprank.operators.overlap import shared_members
from snaprank.operators.profiles import distributions, facet_distributions, parse_distribution, piece_list
from snaprank.operators.rows import pick_row
from snaprank.sources.tables import Tables

CHINA = "中国"


def _place(col) -> F.Column:
    return F.when(non_empty(col), col)


def creator_profile(follows: DataFrame, fans: DataFrame, as_of: str) -> DataFrame:
    """Per creator and facet (province, city, constellation, gender, age):
    distribution and modal value over its distinct known followers."""
    pairs = follows.select("creator_id", "follower_id").distinct()
    people = fans.select(F.col("user_id").alias("follower_id"), "country", "province", "city",
                         "gender", birth_date(F.col("birthday")).alias("born"))
    joined = pairs.join(people, "follower_id")
    in_china = F.col("country") == CHINA
    facets = {
        "province": F.when(in_china, _place(F.col("province"))),
        "city": F.when(in_china, _place(F.col("city"))),
        "constellation": constellation(F.col("born")),
        "gender": F.when(F.col("gender").isin(0, 1, 2), F.col("gender").cast("string")),
        "age": age_bucket(age_on(F.col("born"), as_date(as_of))),
    }
    return facet_distributions(joined, ["creator_id"], facets)


def video_profile(comments: DataFrame, fans: DataFrame, as_of: str) -> DataFrame:
    """Per video and facet (province, city, age): distribution and modal
    value over its distinct commenters known to the fan table."""
    pairs = comments.select("video_id", "commenter_id").distinct()
    people = fans.select(F.col("user_id").alias("commenter_id"), "province", "city",
                         birth_date(F.col("birthday")).alias("born"))
    joined = pairs.join(people, "commenter_id")
    facets = {
        "province": _place(F.col("province")),
        "city": _place(F.col("city")),
        "age": age_bucket(age_on(F.col("born"), as_date(as_of))),
    }
    return facet_distributions(joined, ["video_id"], facets)


def video_gender(comments: DataFrame) -> DataFrame:
    """Per video: gender distribution of distinct commenters, each with the
    gender stated on its latest comment on that video."""
    latest = pick_row(comments, ["video_id", "commenter_id"], ["created_at", "comment_id", "gender"],
                      ["gender"])
    counted = (latest.where(F.col("gender").isin(0, 1, 2))
               .groupBy("video_id", F.col("gender").cast("string").alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    return distributions(counted, ["video_id"])


def first_arrivals(comments: DataFrame) -> DataFrame:
    """One row per comment id: the first arrival by ingested_at, then the
    smallest created_at."""
    cols = [c for c in comments.columns if c not in ("comment_id",)]
    return pick_row(comments, ["comment_id"], ["ingested_at", "created_at"], cols, largest=False)


def active_hours(comments: DataFrame) -> DataFrame:
    """Per creator: spread of its comments over hours of the day (00..23) and
    weekdays (1 = Sunday .. 7 = Saturday), and the number of comments."""
    once = first_arrivals(comments.where(F.col("creator_id").isNotNull())
                          .select("comment_id", "ingested_at", "created_at", "creator_id"))
    marks = once.select(
        "creator_id",
        F.explode(F.array(
            F.struct(F.lit("h").alias("kind"), F.lpad(F.hour("created_at").cast("string"), 2, "0").alias("v")),
            F.struct(F.lit("w").alias("kind"), F.dayofweek("created_at").cast("string").alias("v")),
        )).alias("m"))
    counted = marks.groupBy("creator_id", F.col("m.kind").alias("kind"), F.col("m.v").alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    piece = F.concat(F.col("v"), F.lit("|"), F.col("n").cast("string"))
    return counted.groupBy("creator_id").agg(
        piece_list(F.collect_list(F.when(F.col("kind") == "h", piece))).alias("hour_distribution"),
        piece_list(F.collect_list(F.when(F.col("kind") == "w", piece))).alias("weekday_distribution"),
        F.sum(F.when(F.col("kind") == "h", F.col("n"))).cast("long").alias("comments"))


def _product_rows(videos: DataFrame, *cols: str) -> DataFrame:
    """One row per (video, promoted product); a product counts once per video."""
    return videos.select(F.explode(distinct_pieces(F.col("product_list"))).alias("product_id"), *cols)


AGE_COLUMNS = [f"age{i}" for i in range(1, 7)]


def product_profile(videos: DataFrame) -> DataFrame:
    """Per product: audience city and province distributions, gender sums,
    age-bucket sums and the top bucket, over the videos that promote it."""
    rows = _product_rows(videos, "city_dist", "province_dist", "male", "female", *AGE_COLUMNS)
    sums = rows.groupBy("product_id").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ["male", "female", *AGE_COLUMNS]])
    top = F.greatest(*[F.struct(F.col(c).alias("n"), F.lit(str(i + 1)).alias("bucket"))
                       for i, c in enumerate(AGE_COLUMNS)])
    sums = sums.withColumn("top_age", F.when(top["n"] > 0, top["bucket"]))
    places = rows.select("product_id", F.explode(F.array(
        F.struct(F.lit("city").alias("kind"), parse_distribution(F.col("city_dist")).alias("p")),
        F.struct(F.lit("province").alias("kind"), parse_distribution(F.col("province_dist")).alias("p")),
    )).alias("k")).select("product_id", F.col("k.kind").alias("kind"), F.explode("k.p").alias("piece"))
    counted = places.groupBy("product_id", "kind", F.col("piece.name").alias("value")).agg(
        F.sum("piece.num").alias("n"))
    dists = distributions(counted, ["product_id", "kind"])
    wide = dists.groupBy("product_id").agg(
        *[F.max(F.when(F.col("kind") == k, F.col(c))).alias(f"{name}")
          for k in ("city", "province")
          for c, name in (("distribution", f"{k}_distribution"), ("mode_value", f"top_{k}"))])
    return sums.join(wide, "product_id", "left").select(
        "product_id", "city_distribution", "top_city", "province_distribution", "top_province",
        "male", "female", *AGE_COLUMNS, "top_age")


def engagement_totals(videos: DataFrame) -> DataFrame:
    """Per creator: video count, comment/share/like totals and truncated averages."""
    per = videos.where(F.col("creator_id").isNotNull()).groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum(F.coalesce("comments", F.lit(0))).cast("long").alias("comments_total"),
        F.sum(F.coalesce("shares", F.lit(0))).cast("long").alias("shares_total"),
        F.sum(F.coalesce("likes", F.lit(0))).cast("long").alias("likes_total"))
    avgs = [F.floor(F.col(f"{m}_total") / F.col("videos")).cast("long").alias(f"avg_{m}")
            for m in ("comments", "shares", "likes")]
    return per.select("*", *avgs)


def _recent(as_of: str) -> F.Column:
    day = F.to_date("created_at")
    return (day >= as_date(add_days(as_of, -29))) & (day <= as_date(as_of))


def reach(videos: DataFrame, as_of: str) -> DataFrame:
    """Exact distinct creators and videos per product, 30-day and all time.

    Videos are unique, so video counts are row counts; creators are made
    distinct with a (product, creator) pre-aggregate instead of a
    multi-distinct expand.
    """
    rows = _product_rows(videos, "creator_id", _recent(as_of).alias("recent"))
    per_creator = rows.groupBy("product_id", "creator_id").agg(
        F.count(F.lit(1)).alias("v"), F.sum(F.col("recent").cast("long")).alias("v30"))
    return per_creator.groupBy("product_id").agg(
        F.count(F.when(F.col("v30") > 0, F.col("creator_id"))).alias("creators_30d"),
        F.sum("v30").cast("long").alias("videos_30d"),
        F.count("creator_id").alias("creators_all"),
        F.sum("v").cast("long").alias("videos_all"))


# Log2 of the HLL sketch size: relative standard error about 0.8%, and exact
# (coupon lists) while a group holds few distinct ids.
SKETCH_LG_K = 14


def reach_day_sketches(videos: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Mergeable distinct-count sketches of creators and videos per product
    and creation day.  Stored daily, they roll up into any window without
    rescanning the videos."""
    rows = _product_rows(videos, "creator_id", "video_id", F.to_date("created_at").alias("day"))
    return rows.groupBy("product_id", "day").agg(
        F.hll_sketch_agg("creator_id", lg_k).alias("creators"),
        F.hll_sketch_agg("video_id", lg_k).alias("videos"))


def reach_from_sketches(sketches: DataFrame, as_of: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct creators and videos per product, 30-day and all time."""
    recent = (F.col("day") >= as_date(add_days(as_of, -29))) & (F.col("day") <= as_date(as_of))
    merged = sketches.groupBy("product_id").agg(
        F.hll_union_agg(F.when(recent, F.col("creators")), True).alias("c30"),
        F.hll_union_agg(F.when(recent, F.col("videos")), True).alias("v30"),
        F.hll_union_agg("creators", True).alias("call"),
        F.hll_union_agg("videos", True).alias("vall"))
    def est(c: str) -> F.Column:
        return F.coalesce(F.round(F.hll_sketch_estimate(c)), F.lit(0)).cast("long")

    return merged.select("product_id", est("c30").alias("creators_30d"), est("v30").alias("videos_30d"),
                         est("call").alias("creators_all"), est("vall").alias("videos_all"))


def reach_approx(videos: DataFrame, as_of: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate (HyperLogLog) distinct creators and videos per product."""
    return reach_from_sketches(reach_day_sketches(videos, lg_k), as_of, lg_k)


def audience_overlap(follows: DataFrame, k: int = 10) -> DataFrame:
    """Per creator, the k others with the most followers in common: how many, and
    their share of the creator's own followers."""
    pairs = follows.select("creator_id", "follower_id").distinct()
    shared = shared_members(pairs, "creator_id", "follower_id")
    both = shared.select(F.explode(F.array(F.struct(F.col("a").alias("creator_id"), F.col("b").alias("other_id")),
                                           F.struct(F.col("b").alias("creator_id"), F.col("a").alias("other_id")))).alias("p"), "shared")
    ranked = rank_within(both.select("p.*", "shared"), ["creator_id"], [F.desc("shared"), F.asc("other_id")], k)
    own = pairs.groupBy("creator_id").agg(F.count(F.lit(1)).alias("followers"))
    return ranked.join(own, "creator_id").select(
        "creator_id", "rank", "other_id", "shared", (F.col("shared") / F.col("followers")).alias("share"))


# ---------------------------------------------------------------- jobs


def creator_audience_profile(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Follower profile per creator (ages as of `as_of`, default the date of
    the latest follow event)."""
    t = Tables(spark, base_dir)
    as_of = as_of or latest_date(t.follows, "followed_at")
    return creator_profile(t.follows, t.fans, as_of)


def video_audience_profile(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Commenter profile per video (ages as of `as_of`, default the date of
    the latest comment)."""
    t = Tables(spark, base_dir)
    as_of = as_of or latest_date(t.video_comments, "created_at")
    return video_profile(t.video_comments, t.fans, as_of)


def video_audience_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commenter gender distribution per video."""
    return video_gender(Tables(spark, base_dir).video_comments)


def product_audience_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audience of each product summed over its promoting videos."""
    return product_profile(Tables(spark, base_dir).videos)


def audience_active_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day and weekday spread of each creator's comments."""
    return active_hours(Tables(spark, base_dir).video_comments)


def creator_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten creators who share the most followers with each creator."""
    return audience_overlap(Tables(spark, base_dir).follows)


def creator_engagement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment, share and like totals and averages per creator."""
    return engagement_totals(Tables(spark, base_dir).videos)


def product_reach(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Exact reach per product over the 30 days ending `as_of` and all time
    (default: the date of the newest video)."""
    t = Tables(spark, base_dir)
    return reach(t.videos, as_of or latest_date(t.videos, "created_at"))


def product_reach_approx(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Approximate reach per product from daily HLL sketches."""
    t = Tables(spark, base_dir)
    return reach_approx(t.videos, as_of or latest_date(t.videos, "created_at"))


# ------------------------------------------- equivalent SQL (DuckDB), for tests
# DuckDB statements over the raw tables, for the default parameters.


def _dist_sql(keys: str) -> str:
    """Distribution string and mode per `keys` from a `counted(keys, value, n)` CTE."""
    return f"""
dists AS (
  SELECT {keys}, string_agg(value || '|' || n, '||' ORDER BY value || '|' || n) AS distribution
  FROM counted GROUP BY ALL),
modes AS (
  SELECT * FROM (
    SELECT {keys}, value AS mode_value, n::BIGINT AS mode_count,
           row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, value DESC) AS rn
    FROM counted)
  WHERE rn = 1),
profile AS (
  SELECT {keys}, distribution, mode_value, mode_count FROM dists JOIN modes USING ({keys}))"""


_BORN = """CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthday <> '1993-01-01'
             THEN try_strptime(birthday, '%Y-%m-%d')::DATE END"""

_AGE_BUCKET = """CASE WHEN age >= 41 THEN '6' WHEN age >= 36 THEN '5' WHEN age >= 31 THEN '4'
              WHEN age >= 25 THEN '3' WHEN age >= 18 THEN '2' WHEN age >= 6 THEN '1' END"""

_CONSTELLATION = """CASE WHEN day(born) >= [20, 19, 21, 21, 21, 22, 23, 23, 23, 23, 22, 22][month(born)]
     THEN ['水瓶座', '双鱼座', '白羊座', '金牛座', '双子座', '巨蟹座', '狮子座', '处女座', '天秤座', '天蝎座', '射手座', '魔羯座'][month(born)]
     ELSE ['水瓶座', '双鱼座', '白羊座', '金牛座', '双子座', '巨蟹座', '狮子座', '处女座', '天秤座', '天蝎座', '射手座', '魔羯座'][((month(born) + 10) % 12) + 1] END"""

CREATOR_AUDIENCE_PROFILE_SQL = f"""
WITH params AS (SELECT max(followed_at)::DATE AS t FROM follows),
pairs AS (SELECT DISTINCT creator_id, follower_id FROM follows),
people AS (SELECT user_id, country, province, city, gender, {_BORN} AS born FROM fans),
joined AS (
  SELECT p.creator_id, f.*, floor(date_diff('day', f.born, params.t) / 365) AS age
  FROM pairs p JOIN people f ON f.user_id = p.follower_id, params),
facets AS (
  SELECT creator_id, 'province' AS facet, province AS value FROM joined
    WHERE country = '中国' AND province <> ''
  UNION ALL SELECT creator_id, 'city', city FROM joined WHERE country = '中国' AND city <> ''
  UNION ALL SELECT creator_id, 'gender', gender::VARCHAR FROM joined WHERE gender IN (0, 1, 2)
  UNION ALL SELECT creator_id, 'age', {_AGE_BUCKET} FROM joined WHERE born IS NOT NULL
  UNION ALL SELECT creator_id, 'constellation', {_CONSTELLATION} FROM joined WHERE born IS NOT NULL),
counted AS (
  SELECT creator_id, facet, value, count(*) AS n FROM facets WHERE value IS NOT NULL GROUP BY ALL),
{_dist_sql("creator_id, facet")}
SELECT * FROM profile
"""

VIDEO_AUDIENCE_PROFILE_SQL = f"""
WITH params AS (SELECT max(created_at)::DATE AS t FROM video_comments),
pairs AS (SELECT DISTINCT video_id, commenter_id FROM video_comments),
people AS (SELECT user_id, province, city, {_BORN} AS born FROM fans),
joined AS (
  SELECT p.video_id, f.*, floor(date_diff('day', f.born, params.t) / 365) AS age
  FROM pairs p JOIN people f ON f.user_id = p.commenter_id, params),
facets AS (
  SELECT video_id, 'province' AS facet, province AS value FROM joined WHERE province <> ''
  UNION ALL SELECT video_id, 'city', city FROM joined WHERE city <> ''
  UNION ALL SELECT video_id, 'age', {_AGE_BUCKET} FROM joined WHERE born IS NOT NULL),
counted AS (
  SELECT video_id, facet, value, count(*) AS n FROM facets WHERE value IS NOT NULL GROUP BY ALL),
{_dist_sql("video_id, facet")}
SELECT * FROM profile
"""

VIDEO_AUDIENCE_GENDER_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT video_id, commenter_id, gender,
           row_number() OVER (PARTITION BY video_id, commenter_id
                              ORDER BY created_at DESC, comment_id DESC, gender DESC NULLS LAST) AS rn
    FROM video_comments)
  WHERE rn = 1),
counted AS (
  SELECT video_id, gender::VARCHAR AS value, count(*) AS n FROM latest
  WHERE gender IN (0, 1, 2) GROUP BY ALL),
{_dist_sql("video_id")}
SELECT * FROM profile
"""

_PRODUCT_PIECES = """
pieces AS (
  SELECT DISTINCT video_id, regexp_replace(p.piece, '^\\s+|\\s+$', '', 'g') AS product_id
  FROM videos, unnest(string_split(coalesce(product_list, ''), ',')) AS p(piece)),
rows AS (
  SELECT p.product_id, v.* EXCLUDE (product_list)
  FROM pieces p JOIN videos v USING (video_id) WHERE p.product_id <> '')"""

PRODUCT_AUDIENCE_PROFILE_SQL = f"""
WITH {_PRODUCT_PIECES},
sums AS (
  SELECT product_id, sum(coalesce(male, 0))::BIGINT AS male, sum(coalesce(female, 0))::BIGINT AS female,
         sum(coalesce(age1, 0))::BIGINT AS age1, sum(coalesce(age2, 0))::BIGINT AS age2,
         sum(coalesce(age3, 0))::BIGINT AS age3, sum(coalesce(age4, 0))::BIGINT AS age4,
         sum(coalesce(age5, 0))::BIGINT AS age5, sum(coalesce(age6, 0))::BIGINT AS age6
  FROM rows GROUP BY 1),
places AS (
  SELECT product_id, 'city' AS kind, city_dist AS s FROM rows
  UNION ALL SELECT product_id, 'province', province_dist FROM rows),
split AS (
  SELECT product_id, kind, p.piece, strpos(p.piece, '|') AS bar
  FROM places, unnest(string_split(coalesce(s, ''), '||')) AS p(piece)),
counted AS (
  SELECT product_id, kind, substr(piece, 1, bar - 1) AS value, sum(substr(piece, bar + 1)::BIGINT) AS n
  FROM split WHERE bar > 1 AND regexp_full_match(substr(piece, bar + 1), '[0-9]+')
  GROUP BY ALL),
{_dist_sql("product_id, kind")}
SELECT s.product_id, c.distribution AS city_distribution, c.mode_value AS top_city,
       p.distribution AS province_distribution, p.mode_value AS top_province,
       male, female, age1, age2, age3, age4, age5, age6,
       CASE WHEN greatest(age1, age2, age3, age4, age5, age6) <= 0 THEN NULL
            WHEN age6 = greatest(age1, age2, age3, age4, age5, age6) THEN '6'
            WHEN age5 = greatest(age1, age2, age3, age4, age5, age6) THEN '5'
            WHEN age4 = greatest(age1, age2, age3, age4, age5, age6) THEN '4'
            WHEN age3 = greatest(age1, age2, age3, age4, age5, age6) THEN '3'
            WHEN age2 = greatest(age1, age2, age3, age4, age5, age6) THEN '2'
            ELSE '1' END AS top_age
FROM sums s
LEFT JOIN profile c ON c.product_id = s.product_id AND c.kind = 'city'
LEFT JOIN profile p ON p.product_id = s.product_id AND p.kind = 'province'
"""

AUDIENCE_ACTIVE_HOURS_SQL = """
WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at, created_at) AS rn
    FROM video_comments WHERE creator_id IS NOT NULL)
  WHERE rn = 1),
hours AS (
  SELECT creator_id, lpad(hour(created_at)::VARCHAR, 2, '0') AS v, count(*) AS n FROM once GROUP BY ALL),
days AS (
  SELECT creator_id, (dayofweek(created_at) + 1)::VARCHAR AS v, count(*) AS n FROM once GROUP BY ALL),
h AS (
  SELECT creator_id, string_agg(v || '|' || n, '||' ORDER BY v || '|' || n) AS dist, sum(n)::BIGINT AS total
  FROM hours GROUP BY 1),
w AS (
  SELECT creator_id, string_agg(v || '|' || n, '||' ORDER BY v || '|' || n) AS dist FROM days GROUP BY 1)
SELECT creator_id, h.dist AS hour_distribution, w.dist AS weekday_distribution, h.total AS comments
FROM h JOIN w USING (creator_id)
"""

CREATOR_ENGAGEMENT_TOTALS_SQL = """
SELECT creator_id, count(*) AS videos,
       sum(coalesce(comments, 0))::BIGINT AS comments_total,
       sum(coalesce(shares, 0))::BIGINT AS shares_total,
       sum(coalesce(likes, 0))::BIGINT AS likes_total,
       (sum(coalesce(comments, 0)) // count(*))::BIGINT AS avg_comments,
       (sum(coalesce(shares, 0)) // count(*))::BIGINT AS avg_shares,
       (sum(coalesce(likes, 0)) // count(*))::BIGINT AS avg_likes
FROM videos WHERE creator_id IS NOT NULL GROUP BY 1
"""

PRODUCT_REACH_SQL = f"""
WITH params AS (SELECT max(created_at)::DATE AS t FROM videos),
{_PRODUCT_PIECES},
marked AS (
  SELECT r.*, r.created_at::DATE BETWEEN params.t - 29 AND params.t AS recent FROM rows r, params)
SELECT product_id,
       count(DISTINCT creator_id) FILTER (WHERE recent) AS creators_30d,
       count(DISTINCT video_id) FILTER (WHERE recent) AS videos_30d,
       count(DISTINCT creator_id) AS creators_all,
       count(DISTINCT video_id) AS videos_all
FROM marked GROUP BY 1
"""

CREATOR_AUDIENCE_OVERLAP_SQL = """
WITH pairs AS (SELECT DISTINCT creator_id, follower_id FROM follows),
own AS (SELECT creator_id, count(*) AS followers FROM pairs GROUP BY 1),
shared AS (
  SELECT a.creator_id, b.creator_id AS other_id, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.follower_id = b.follower_id AND a.creator_id <> b.creator_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY creator_id ORDER BY shared DESC, other_id) AS rank FROM shared)
SELECT creator_id, rank::INTEGER AS rank, other_id, shared, shared / followers AS share
FROM ranked JOIN own USING (creator_id) WHERE rank <= 10
"""
