import pytest

from snaprank.plans import attribute_history, attribution
from tests.oracle import assert_matches

DAILY = "d string, creator_id long, label string, province string, city string, verified int"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_history_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(attribute_history.creator_attribute_history(spark, folder), folder, attribute_history.CREATOR_ATTRIBUTE_HISTORY_SQL)


def test_history_grows_day_by_day(spark, sf_dir, scratch_dir):
    whole = rows_of(attribute_history.creator_attribute_history(spark, sf_dir))
    for day in ("20240304", "20240311", "20240304", "20240312", "20240312", "20240330"):
        found = attribute_history.creator_attribute_history(spark, sf_dir, day, scratch_dir)
    assert rows_of(found) == whole


def test_unknown_values_leave_the_last_known_in_force(spark):
    # Made-up snapshots: a creator first seen without values, and a day that is none.
    daily = spark.createDataFrame([
        ("20240228", 1, None, "", "null", None), ("20240229", 1, "food", " ", None, None), ("20240229", 1, "food", " ", None, None),
        ("20240302", 1, "null", None, "", 1), ("20240303", 1, "food", None, "", 1), ("20240399", 1, "x", "x", "x", 2)], DAILY)
    assert rows_of(attribute_history.periods(attribute_history.observations(daily))) == [
        (1, "20240228", "20240228", None, None, None, None, 1), (1, "20240229", "20240301", "food", None, None, None, 1),
        (1, "20240302", None, "food", None, None, 1, 2)]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_attribution_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_matches(attribution.creator_sales_attribution(spark, folder), folder, attribution.CREATOR_SALES_ATTRIBUTION_SQL)


def test_sales_are_divided_by_likes(spark):
    # Made-up week: product 7 has videos of two creators and of none, product 8 has no liked video.
    sales = spark.createDataFrame([("20240324", "7", 10), ("20240330", "7", 110), ("20240325", "7", -1), ("20240324", "8", 0),
                                   ("20240326", "8", 5), ("20240323", "9", 0), ("20240330", "9", 9)], "d string, product_id string, sales long")
    likes = spark.createDataFrame([("20240324", v, 0) for v in (1, 2, 3, 4)] + [
        ("20240330", 1, 30), ("20240330", 2, 10), ("20240329", 3, 60), ("20240330", 4, -5)], "dt string, video_id long, likes long")
    videos = spark.createDataFrame([(1, 100, "7,7"), (2, 200, "7, "), (3, None, "7"), (4, 200, "7,8")],
                                   "video_id long, creator_id long, product_list string")
    assert rows_of(attribution.attribute_sales(sales, likes, videos, "20240330")) == [
        ("7", 100, 30, 30.0), ("7", 200, 10, 10.0), ("7", None, 60, 60.0), ("8", None, 0, 5.0)]
