"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages except the last
filter rows and preserve every input column, regardless of its name. Null texts are treated as empty, long texts are
not truncated, nulls in other columns pass through, and empty input yields empty output. Each stage's output is
materialized to shared storage, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.llm.digest_index import DigestIndex
from ripplecast.llm.near_duplicates import drop_near_duplicates
from ripplecast.llm.packing import assemble_sequences, pack
from ripplecast.llm.quality import QualityModel
from ripplecast.llm.queries import (
    LANGUAGE_POWER,
    SEQUENCE_LENGTH,
    document_pieces,
    language_mixer,
    sequence_layout,
)
from ripplecast.llm.tables import read_table, write_and_measure
from ripplecast.session import new_scratch_path

# Target mixture size, as a fraction of the word count after deduplication.
MIXTURE_SIZE_RATIO = 0.75


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fitted on the ``labels`` table. Keep all rows if there are no labels.

    Identical texts get the same score, so duplicate rows are kept or dropped together. The threshold is inclusive.
    """
    return QualityModel.fit_texts(docs, read_table(spark, sf_dir, "labels")).accept(
        docs
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return DigestIndex.at(spark, new_scratch_path(spark, "digests")).deduplicate(
        docs, delivery=sf_dir
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the smallest id in each cluster.

    Documents with no id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to ``MIXTURE_SIZE_RATIO``, weighting each language by the square root of its size.

    Documents are never upsampled, since that would undo deduplication. A language too small to fill its quota, even
    one with a single row, is kept in full, and the others make up the shortfall. Rows without a ``lang`` are classified
    like any other. With fewer than two languages, all rows are kept. Tied texts share a sampling rate but are sampled
    independently, and duplicate rows are kept or dropped together.
    """
    mixer = language_mixer(docs)
    size_ratio = MIXTURE_SIZE_RATIO if len(mixer.available) > 1 else 1.0
    return mixer.tempered(LANGUAGE_POWER, size_ratio, max_rate=1.0).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including duplicates, a position in a sequence of at most 2,048 tokens."""
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("mixing", balance_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, n_stages: int = len(STAGES)) -> DataFrame:
    """Run the first ``n_stages`` stages (all by default) on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:n_stages]:
        docs = write_and_measure(stage(spark, docs, sf_dir)).rows
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Like ``run``, but write the packed sequences and their token ids to Parquet instead of returning the layout."""
    mixed_df = run(spark, sf_dir, len(STAGES) - 1)
    assemble_sequences(pack(document_pieces(mixed_df), SEQUENCE_LENGTH)).write.parquet(
        output_path
    )
