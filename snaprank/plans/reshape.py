"""Row reshaping of master records: product lists, age buckets,
distribution strings and birth-year animals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.functions.calendar import birth_date, cycle_animal
from snaprank.functions.text import list_pieces
from snaprank.operators.profiles import parse_distribution
from snaprank.sources.tables import Tables


def explode_products(videos: DataFrame) -> DataFrame:
    """One row per video and listed product, with its 1-based position."""
    return videos.select("video_id", F.posexplode(list_pieces(F.col("product_list"))).alias("pos", "product_id")
                         ).select("video_id", (F.col("pos") + 1).cast("int").alias("position"), "product_id")


def unpivot_ages(videos: DataFrame) -> DataFrame:
    """(video, bucket, count) rows from the six age-bucket columns."""
    cols = [f"age{i}" for i in range(1, 7)]
    long = videos.select("video_id", *[F.col(c) for c in cols]).unpivot(
        "video_id", cols, "column", "num")
    return long.where(F.col("num").isNotNull()).select(
        "video_id", F.substring("column", 4, 1).cast("int").alias("bucket"), "num")


def parse_place_distributions(videos: DataFrame) -> DataFrame:
    """(video, kind, name, num) rows from the city and province strings."""
    kinds = F.array(
        F.struct(F.lit("city").alias("kind"), parse_distribution(F.col("city_dist")).alias("p")),
        F.struct(F.lit("province").alias("kind"), parse_distribution(F.col("province_dist")).alias("p")))
    return (videos.select("video_id", F.explode(kinds).alias("k"))
            .select("video_id", F.col("k.kind").alias("kind"), F.explode("k.p").alias("piece"))
            .select("video_id", "kind", F.col("piece.name").alias("name"), F.col("piece.num").alias("num")))


def birth_animals(fans: DataFrame) -> DataFrame:
    """Twelve-year cycle animal of each fan's birth year (known birthdays)."""
    born = fans.select("user_id", birth_date(F.col("birthday")).alias("born")).where(F.col("born").isNotNull())
    year = F.year("born")
    return born.select("user_id", year.cast("int").alias("birth_year"), cycle_animal(year).alias("animal"))


def video_product_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per video and promoted product."""
    return explode_products(Tables(spark, base_dir).videos)


def video_age_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age-bucket counts of videos as rows."""
    return unpivot_ages(Tables(spark, base_dir).videos)


def video_distribution_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and province distribution strings of videos as rows."""
    return parse_place_distributions(Tables(spark, base_dir).videos)


def fan_birth_animal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth-year animal per fan."""
    return birth_animals(Tables(spark, base_dir).fans)


# ------------------------------------------- equivalent SQL (DuckDB), for tests

VIDEO_PRODUCT_EXPLODE_SQL = """
WITH pieces AS (
  SELECT video_id, regexp_replace(p.piece, '^\\s+|\\s+$', '', 'g') AS product_id, p.i
  FROM videos, unnest(string_split(coalesce(product_list, ''), ',')) WITH ORDINALITY AS p(piece, i))
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY i)::INTEGER AS position, product_id
FROM pieces WHERE product_id <> ''
"""

VIDEO_AGE_UNPIVOT_SQL = """
SELECT video_id, bucket, num FROM (
  SELECT video_id, 1 AS bucket, age1 AS num FROM videos
  UNION ALL SELECT video_id, 2, age2 FROM videos
  UNION ALL SELECT video_id, 3, age3 FROM videos
  UNION ALL SELECT video_id, 4, age4 FROM videos
  UNION ALL SELECT video_id, 5, age5 FROM videos
  UNION ALL SELECT video_id, 6, age6 FROM videos)
WHERE num IS NOT NULL
"""

VIDEO_DISTRIBUTION_PARSE_SQL = """
WITH raw AS (
  SELECT video_id, 'city' AS kind, city_dist AS s FROM videos
  UNION ALL SELECT video_id, 'province', province_dist FROM videos),
pieces AS (
  SELECT video_id, kind, p.piece FROM raw, unnest(string_split(coalesce(s, ''), '||')) AS p(piece)),
split AS (
  SELECT video_id, kind, piece, strpos(piece, '|') AS bar FROM pieces)
SELECT video_id, kind, substr(piece, 1, bar - 1) AS name, substr(piece, bar + 1)::BIGINT AS num
FROM split
WHERE bar > 1 AND regexp_full_match(substr(piece, bar + 1), '[0-9]+')
"""

FAN_BIRTH_ANIMAL_SQL = """
SELECT user_id, year(b)::INTEGER AS birth_year,
       (['猴', '鸡', '狗', '猪', '鼠', '牛', '虎', '兔', '龙', '蛇', '马', '羊'])[(year(b) % 12) + 1] AS animal
FROM (SELECT user_id, try_strptime(birthday, '%Y-%m-%d')::DATE AS b FROM fans
      WHERE regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthday <> '1993-01-01')
WHERE b IS NOT NULL
"""
