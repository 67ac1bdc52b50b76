"""Index formulas for videos and creators, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _n(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast("double")


def video_index(creator_likes: Column, likes: Column, comments: Column, shares: Column) -> Column:
    """Engagement index of a video (real division, missing counters as 0):
    round(f/100*0.1 + likes/10000*0.5 + comments/1000*0.2 + shares/100*0.2, 2)
    where f is the total likes of the video's creator."""
    raw = (_n(creator_likes) / 100 * 0.1 + _n(likes) / 10000 * 0.5
           + _n(comments) / 1000 * 0.2 + _n(shares) / 100 * 0.2)
    return F.round(raw, 2)


def creator_index(followers: Column, likes_total: Column) -> Column:
    """Influence index of a creator: round(followers + likes_total/100000, 2)."""
    return F.round(_n(followers) + _n(likes_total) / 100000, 2)


def int_div(a: Column, b: int) -> Column:
    """SQL `div`: integral quotient truncated toward zero."""
    return F.call_function("div", a.cast("long"), F.lit(b).cast("long"))


def growth_index(followers: Column, followers_gain: Column, likes_gain: Column) -> Column:
    """Growth index with integer division:
    f div 1000000 + (gain_f div 10000) * 0.5 + (gain_l div 10000) * 0.5."""
    return (int_div(followers, 1000000).cast("double")
            + int_div(followers_gain, 10000).cast("double") * 0.5
            + int_div(likes_gain, 10000).cast("double") * 0.5)
