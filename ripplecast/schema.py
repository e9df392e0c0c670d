"""Engagement log schema and the four engagement types used as prediction targets.

Each log row is one impression: a tweet shown to a reader. Timestamps are epoch seconds. Loaded logs also have a
unique ``row_id``, which is the key for all per-row results and random sampling.
"""

from typing import NamedTuple

LIST = "array<string>"
TEXT = "string"
NUMBER = "bigint"
FLAG = "boolean"

# The fields of a log line, in file order. The last four are the labels.
LOG_FIELDS = {
    "text_tokens": LIST,
    "hashtags": LIST,
    "tweet_id": TEXT,
    "media": LIST,
    "links": LIST,
    "domains": LIST,
    "tweet_type": TEXT,
    "language_id": TEXT,
    "tweet_ts": NUMBER,
    "author_id": TEXT,
    "author_followers": NUMBER,
    "author_following": NUMBER,
    "author_verified": FLAG,
    "author_created": NUMBER,
    "reader_id": TEXT,
    "reader_followers": NUMBER,
    "reader_following": NUMBER,
    "reader_verified": FLAG,
    "reader_created": NUMBER,
    "author_follows_reader": FLAG,
    "reply_ts": NUMBER,
    "retweet_ts": NUMBER,
    "quote_ts": NUMBER,
    "like_ts": NUMBER,
}


class Target(NamedTuple):
    """An engagement type with its column names and display name."""

    name: str
    timestamp: str
    prediction: str
    plain_name: str


# Ordered from the most to the least significant bit of the engagement class.
TARGETS = (
    Target("reply", "reply_ts", "prediction_reply", "reply"),
    Target("retweet", "retweet_ts", "prediction_retweet", "retweet"),
    Target("retweet_c", "quote_ts", "prediction_quote", "quote"),
    Target("like", "like_ts", "prediction_fav", "like"),
)
N_ENGAGEMENT_CLASSES = 2 ** len(TARGETS)


def get_target(name: str) -> Target:
    for target in TARGETS:
        if target.name == name:
            return target
    raise ValueError(
        f"Unknown target {name!r}; choose from {[target.name for target in TARGETS]}"
    )
