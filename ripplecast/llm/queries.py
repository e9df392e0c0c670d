"""Predefined queries with the signature ``query(spark, data_dir)`` over the Parquet tables of a corpus.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``; ``pages`` has
``page_id``, ``url`` and ``html``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.llm import quality
from ripplecast.llm.digest_index import DigestIndex
from ripplecast.llm.domains import DomainClassifier
from ripplecast.llm.minhash import BitMinHash
from ripplecast.llm.mixing import Mixer
from ripplecast.llm.near_duplicates import near_duplicate_groups
from ripplecast.llm.packing import pack
from ripplecast.llm.prefix_trie import PrefixTrie
from ripplecast.llm.randomness import RandomnessModel, bootstrap_samples
from ripplecast.llm.repeats import remove_repeats
from ripplecast.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, find_secrets
from ripplecast.llm.spelling import extract_words, find_spelling_variants
from ripplecast.llm.style_tree import extract_main_text
from ripplecast.llm.suffix_tree import score_texts
from ripplecast.llm.tables import read_table
from ripplecast.llm.tokenizing import tokenize_documents
from ripplecast.llm.url_rules import ALLOW, BLOCK, UrlRules
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.session import new_scratch_path

SEQUENCE_LENGTH = 2048
END_ID = 0
TOKENIZER_NAME = "byte_bpe_50k.json"
MAX_LANGUAGE_EXAMPLES = 20_000
LANGUAGE_POWER = 0.5
MIN_REPEAT_BYTES = 400
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string is ``fold`` modulo ``n_folds``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_mixer(
    documents: DataFrame, max_examples: int = MAX_LANGUAGE_EXAMPLES
) -> Mixer:
    """Build a mixer with one domain per ``lang`` value, trained on up to roughly ``max_examples`` documents."""
    return Mixer.of(documents, DomainClassifier.fit(documents, "lang", max_examples))


def document_pieces(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. The tokenizer defaults to ``TOKENIZER_NAME`` under ``$TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_documents(documents, tokenizer_path, SEQUENCE_LENGTH, END_ID)


def sequence_layout(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = document_pieces(documents, tokenizer_path)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their three-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        BitMinHash(shingle_words=3, min_percent=85),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a suffix tree model and by word frequency, holding out one of seven folds from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(7, 2)
    scores = score_texts(documents, is_training=~is_held_out)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with learned rules, holding out the labels of one of five folds from training."""
    is_held_out = _in_fold(5, 0)
    stats = quality.compute_statistics(read_table(spark, data_dir, "documents"))
    model = quality.QualityModel.fit(
        stats, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int")
    return model.score(stats).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Add the documents to a digest index (a new one by default) and flag which copy of each text to keep."""
    index = DigestIndex.at(spark, index_path or new_scratch_path(spark, "digests"))
    dedup_results = index.add(
        read_table(spark, data_dir, "documents"), delivery=data_dir
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes, returning removal statistics and the remaining ``text``.

    The digest is computed over the remaining bytes. In ``text``, a partially removed character becomes U+FFFD.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "(n_bytes - length(kept)) / greatest(n_bytes, 1) AS removed_share",
        "make_valid_utf8(string(kept)) AS text",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's secrets: counts by kind, a digest of the known-pattern spans, and all spans without values."""
    documents = read_table(spark, data_dir, "documents")
    model = RandomnessModel.fit(bootstrap_samples(documents))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return documents.select(
        "doc_id", find_secrets("text", model).alias("found")
    ).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("found", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans("found").alias("spans"),
        count_spans(RANDOM_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, splitting only those that are longer."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates that weight languages by the square root of their size, preserving total size.

    Each row includes the document's most likely ``domain`` and that domain's target and expected token counts.
    """
    mixture = language_mixer(read_table(spark, data_dir, "documents")).tempered(
        LANGUAGE_POWER
    )
    domain_rows = [
        (i, name, mixture.targets[name], mixture.expected[name])
        for i, name in enumerate(mixture.targets)
    ]
    totals = create_small_dataframe(
        spark,
        domain_rows,
        "likeliest int, domain string, domain_target double, domain_expected double",
    )
    sampled = mixture.draw().withColumn(
        "likeliest", F.array_position("posteriors", F.array_max("posteriors")) - 1
    )
    return sampled.join(F.broadcast(totals), "likeliest", "left").select(
        "key.doc_id",
        "n_tokens",
        "domain",
        "posteriors",
        "rate",
        "n_copies",
        "domain_target",
        "domain_expected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule in ``URL_RULES`` matching its URL. Unmatched pages are allowed."""
    rules = UrlRules.of(
        create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    )
    return rules.judge(read_table(spark, data_dir, "pages"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix, how many conversations share it, and how much text sharing saves."""
    return PrefixTrie.of(read_table(spark, data_dir, "conversations")).report()


def word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to its more common spelling, if it has one."""
    return find_spelling_variants(
        extract_words(read_table(spark, data_dir, "documents"))
    )
