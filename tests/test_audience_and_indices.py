import pytest
from pyspark.sql import functions as F

from snaprank.plans import audience as au
from snaprank.plans import indices as ix
from snaprank.plans import reshape as rs
from snaprank.plans import video_boards as vb
from tests.oracle import assert_matches

CASES = [
    (vb.video_product_day_board, vb.VIDEO_PRODUCT_DAY_BOARD_SQL),
    (vb.video_product_today_board, vb.VIDEO_PRODUCT_TODAY_BOARD_SQL),
    (vb.video_product_week_board, vb.VIDEO_PRODUCT_WEEK_BOARD_SQL),
    (au.creator_audience_profile, au.CREATOR_AUDIENCE_PROFILE_SQL),
    (au.video_audience_profile, au.VIDEO_AUDIENCE_PROFILE_SQL),
    (au.video_audience_gender, au.VIDEO_AUDIENCE_GENDER_SQL),
    (au.product_audience_profile, au.PRODUCT_AUDIENCE_PROFILE_SQL),
    (au.audience_active_hours, au.AUDIENCE_ACTIVE_HOURS_SQL),
    (au.creator_engagement_totals, au.CREATOR_ENGAGEMENT_TOTALS_SQL),
    (au.product_reach, au.PRODUCT_REACH_SQL),
    (ix.video_influence_index, ix.VIDEO_INFLUENCE_INDEX_SQL),
    (ix.creator_influence_index, ix.CREATOR_INFLUENCE_INDEX_SQL),
    (ix.creator_recent_video_index, ix.CREATOR_RECENT_VIDEO_INDEX_SQL),
    (ix.creator_label_resolution, ix.CREATOR_LABEL_RESOLUTION_SQL),
    (rs.video_product_explode, rs.VIDEO_PRODUCT_EXPLODE_SQL),
    (rs.video_age_unpivot, rs.VIDEO_AGE_UNPIVOT_SQL),
    (rs.video_distribution_parse, rs.VIDEO_DISTRIBUTION_PARSE_SQL),
    (rs.fan_birth_animal, rs.FAN_BIRTH_ANIMAL_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, job, sql):
    assert assert_matches(job(spark, sf_dir), sf_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_approx_reach_within_tolerance(spark, sf_dir):
    exact = au.product_reach(spark, sf_dir)
    approx = au.product_reach_approx(spark, sf_dir)
    joined = exact.alias("e").join(approx.alias("a"), "product_id", "full")
    assert joined.where(F.col("e.creators_all").isNull() | F.col("a.creators_all").isNull()).count() == 0
    for c in ["creators_30d", "videos_30d", "creators_all", "videos_all"]:
        e, a = F.col(f"e.{c}"), F.col(f"a.{c}")
        slack = F.greatest(F.lit(1.0), e * 0.05)
        assert joined.where(F.abs(a - e) > slack).count() == 0, c
