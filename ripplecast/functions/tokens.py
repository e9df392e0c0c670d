"""Column expressions for token lists.

A list column is either an array (as written by the log loader) or a tab-separated string (as in the
raw log files). Operators accept both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

TEXT_COLUMN = "text_tokens"


def split_list(text: Column) -> Column:
    """Split on tabs and drop empty items, preserving order. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\t"), "")


def tokenize(text: Column) -> Column:
    """Split on tabs or spaces and drop empty tokens, preserving order and duplicates."""
    return split_list(F.replace(text, F.lit(" "), F.lit("\t")))


def _is_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def token_array(df: DataFrame, column: str = TEXT_COLUMN) -> Column:
    """Return the tokens in ``column`` as a non-null array."""
    return (
        F.coalesce(F.col(column), F.array())
        if _is_array(df, column)
        else tokenize(F.col(column))
    )


def list_text(df: DataFrame, column: str) -> Column:
    """Return the list in ``column`` as a tab-separated string."""
    return F.array_join(column, "\t") if _is_array(df, column) else F.col(column)


def pad_ids(token_ids: Column, length: int) -> Column:
    """Increment ids by one to reserve 0 for padding, then right-pad to ``length``."""
    padding = F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size(token_ids))
    return F.concat(F.transform(token_ids, lambda token_id: token_id + 1), padding)
