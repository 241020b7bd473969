"""Business rules shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELED_STATUSES = ("canceled", "unavailable")
LOW_SCORE_THRESHOLD = 2


def is_canceled() -> Column:
    """Check whether ``order_status`` is canceled or unavailable; false if the status is null."""
    return F.coalesce(F.col("order_status").isin(*CANCELED_STATUSES), F.lit(False))


def is_low_score() -> Column:
    """Check whether ``review_score`` is at most ``LOW_SCORE_THRESHOLD``; null if the score is null."""
    return F.col("review_score") <= LOW_SCORE_THRESHOLD
