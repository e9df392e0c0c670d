"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.operators.small_tables import create_small_dataframe

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row digest kept score statistics count bucket weight position word n_tokens n_copies rate".split(),
    *"component_id keep_id quality label domain draw layout salt host spans start length offset a.b".split(),
    *"path rule verdict scope prefix depth node parent top mass n_bytes n form root group size end".split(),
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: object, alphabet: str = "aeinorst") -> str:
    """Generate random words from ``alphabet``, with sentence and line breaks."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "Word"),
    (5, "word"),
    (6, generate_text(40_000, "long")),
    (7, generate_text(120, "repeated")),
    (7, generate_text(120, "repeated")),
    (8, "ÉTÉ été 日本語\xa0😀 \x00\x1c İ"),
    (9, generate_text(90, "one")),
    (9, generate_text(90, "other")),
    (None, generate_text(100, "nameless")),
    (None, None),
    (-(2**63), "x" * 5_000),
    (2**63 - 1, "a b"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_parquet_rows(
    data_dir: str,
    name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "conversations"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()
