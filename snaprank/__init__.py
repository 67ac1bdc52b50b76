"""snaprank: Spark-native analytics for daily-snapshot and event data.

DataFrame-in, DataFrame-out jobs for a short-video / e-commerce platform:
rank boards over snapshot deltas, audience profiles, influence indices,
label resolution, keyed upserts and table checks, report queries, review
text statistics, a text classifier and streaming comment jobs.
"""

__all__ = ["session"]
