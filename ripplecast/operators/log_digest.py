"""Log content digests, used to detect whether a saved model's input data has changed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.labels import label
from ripplecast.functions.tabular import TABULAR_FIELDS
from ripplecast.functions.tokens import TEXT_COLUMN, list_text
from ripplecast.schema import TARGETS


class LogDigest(NamedTuple):
    """One digest per column group that a model reads independently. Columns that no model reads are excluded.

    A digest is a sum of hashes, so it ignores order and partitioning. Each hash includes the ``row_id``, so moving
    a value to another row changes the digest. Engagements are hashed by label only, not by timestamp.
    """

    rows: str
    texts: str
    tabular: str
    labels: dict[str, str]

    @classmethod
    def of(cls, log: DataFrame) -> "LogDigest":
        """Compute all digests in one scan without shuffling rows. Lists hash the same as arrays or as text."""
        column_groups = [
            [],
            [list_text(log, TEXT_COLUMN)],
            [list_text(log, name) for name in TABULAR_FIELDS],
        ]
        column_groups += [[label(target.name)] for target in TARGETS]
        rows, texts, tabular, *labels = log.select(*map(_digest, column_groups)).first()
        return cls(
            rows,
            texts,
            tabular,
            {target.name: digest for target, digest in zip(TARGETS, labels)},
        )


def _digest(values: list[Column]) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish (x, null) from (null, x).
    hashes = F.xxhash64("row_id", *values, *map(F.isnull, values))
    return F.concat_ws(":", F.count("*"), F.sum(hashes.cast("decimal(28)")))
