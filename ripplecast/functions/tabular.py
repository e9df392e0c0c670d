"""The 24 tabular features derived from a log row's non-text columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.tokens import list_text

HOUR = 3_600
DAY = 86_400
WEEK = 604_800
MEGASECOND = 1_000_000

# Model inputs 0-15, which are robust-scaled.
NUMERIC_FEATURES = (
    "author_following",
    "author_followers",
    "reader_followers",
    "reader_following",
    "account_gap",
    "reader_age",
    "tweet_hour",
    "language_rank",
    "n_gif",
    "n_video",
    "n_photo",
    "author_created_mega",
    "reader_created_mega",
    "tweet_ts_mega",
    "reader_follow_ratio",
    "author_follow_ratio",
)
# Model inputs 16-23, which are 0 or 1.
INDICATOR_FEATURES = (
    "tweet_type_0",
    "tweet_type_1",
    "tweet_type_2",
    "author_verified",
    "reader_verified",
    "author_follows_reader",
    "has_links",
    "author_is_newer",
)
# Source columns required to compute these features.
TABULAR_FIELDS = (
    *(
        "media",
        "links",
        "tweet_type",
        "language_id",
        "tweet_ts",
        "author_follows_reader",
    ),
    *("author_followers", "author_following", "author_verified", "author_created"),
    *("reader_followers", "reader_following", "reader_verified", "reader_created"),
)
# Tweet types to one-hot encode. The list is fixed so that an unexpected type cannot shift feature indices.
TWEET_TYPES = ("Quote", "Retweet", "TopLevel")


def count_occurrences(text: Column, substring: str) -> Column:
    """Count case-sensitive occurrences of ``substring`` in ``text``. Return 0 for null."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return F.coalesce((removed_bytes / len(substring.encode())).cast("int"), F.lit(0))


def has_items(text: Column) -> Column:
    """Return 1 if a tab-separated list has a non-empty item, otherwise 0."""
    return F.coalesce(F.btrim(text, F.lit("\t")) != "", F.lit(False)).cast("int")


def language_rank(language: Column, ranks: Mapping[str, int]) -> Column:
    """Return the highest rank among the ids that ``language`` contains, or 0 if none match."""
    sorted_ranks = sorted(ranks.items(), key=lambda entry: (-entry[1], entry[0]))
    return F.coalesce(
        *(F.when(language.contains(name), rank) for name, rank in sorted_ranks),
        F.lit(0),
    )


def hour_of_day(ts_col: str, time_zone: str = "UTC") -> Column:
    """Extract the hour (0-23) in ``time_zone`` from epoch seconds, regardless of the session time zone."""
    if time_zone == "UTC":
        return F.expr(f"int(pmod({ts_col}, {DAY}) div {HOUR})")
    utc_ts = F.expr(
        f"timestampadd(SECOND, {ts_col}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ts))


def period_start(ts_col: str, period_seconds: int) -> Column:
    """Round epoch seconds down to the start of the UTC hour, day or week, as given by ``period_seconds``."""
    return F.expr(f"try_subtract({ts_col}, pmod({ts_col}, {period_seconds}))")


def megaseconds_between(start_col: str, end_col: str) -> Column:
    """Return the difference in megaseconds, truncated toward zero. Fall back to decimal on bigint overflow."""
    return F.expr(
        f"coalesce(try_subtract({end_col}, {start_col}) div {MEGASECOND},"
        f" (CAST({end_col} AS DECIMAL(20, 0)) - {start_col}) div {MEGASECOND})"
    )


def replace_zero_with_one(count_col: str) -> Column:
    """Replace a follow count of 0 with 1 to avoid division by zero."""
    return F.expr(f"if({count_col} = 0, 1, {count_col})")


def content_features(
    log_df: DataFrame, ranks: Mapping[str, int], time_zone: str = "UTC"
) -> dict[str, Column]:
    """Build the tweet's media, link, language and hour-of-day features."""
    media = list_text(log_df, "media")
    return {
        "n_gif": count_occurrences(media, "GIF"),
        "n_video": count_occurrences(media, "Video"),
        "n_photo": count_occurrences(media, "Photo"),
        "has_links": has_items(list_text(log_df, "links")),
        "language_rank": language_rank(F.col("language_id"), ranks),
        "tweet_hour": hour_of_day("tweet_ts", time_zone),
    }


def account_features() -> dict[str, Column]:
    """Build follow, account age and verification features for the author and reader. Null inputs propagate."""
    count_cols = (
        "author_following",
        "author_followers",
        "reader_followers",
        "reader_following",
    )
    counts = {name: replace_zero_with_one(name) for name in count_cols}
    ts_cols = ("author_created", "reader_created", "tweet_ts")
    flag_cols = ("author_verified", "reader_verified", "author_follows_reader")
    account_gap = megaseconds_between("reader_created", "author_created")
    return {
        **counts,
        "account_gap": account_gap,
        "reader_age": megaseconds_between("reader_created", "tweet_ts"),
        **{f"{ts_col}_mega": F.expr(f"{ts_col} / {MEGASECOND}") for ts_col in ts_cols},
        "reader_follow_ratio": counts["reader_followers"] / counts["reader_following"],
        "author_follow_ratio": counts["author_followers"] / counts["author_following"],
        **{flag: F.expr(f"int({flag})") for flag in flag_cols},
        "author_is_newer": (account_gap >= 0).cast("int"),
    }


def tabular_features(
    log_df: DataFrame, ranks: Mapping[str, int], time_zone: str = "UTC"
) -> dict[str, Column]:
    """Return all 24 unscaled features, keyed by name."""
    type_flags = {
        f"tweet_type_{i}": F.expr(f"int(tweet_type <=> '{name}')")
        for i, name in enumerate(TWEET_TYPES)
    }
    return {
        **account_features(),
        **content_features(log_df, ranks, time_zone),
        **type_flags,
    }
