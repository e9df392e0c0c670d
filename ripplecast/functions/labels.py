"""Engagement labels. Any non-null engagement timestamp counts as a positive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripplecast.schema import TARGETS, get_target


def label(target: str) -> Column:
    """Return the binary label for ``target``: 1 if the reader engaged, otherwise 0."""
    return F.col(get_target(target).timestamp).isNotNull().cast("int")


def engagement_class() -> Column:
    """Encode the four labels as a bitmask from 0 to 15: 8*reply + 4*retweet + 2*quote + like."""
    return sum(
        label(target.name) * 2**bit for bit, target in enumerate(reversed(TARGETS))
    )
