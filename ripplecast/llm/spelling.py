"""Group the spelling variants in a corpus by canonical form.

A word's form is the most frequent word at edit distance 1, provided it is at least ``min_ratio`` times as frequent.
Following these links leads to a root, which identifies the group. Counts increase with every link, so chains are
acyclic and short.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.edit_tiles import MAX_GROUP_WORDS, find_near_words
from ripplecast.llm.tables import Stored, ascii_lower, write_and_measure, text_or_empty

LETTERS = "A-Za-z\u00c0-\u00ff"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 5, 3, 2


def extract_words(documents: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of the character class ``letters``, lowercasing A-Z.

    Null and empty texts produce no rows, and long texts are not truncated. Every input row is processed, including
    duplicates and rows with null or duplicate ids. Other columns are ignored.
    """
    matches = F.regexp_extract_all(text_or_empty(), F.lit(f"[{letters}]+"), 0)
    return documents.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", ascii_lower(F.col("word"))
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    max_group: int = MAX_GROUP_WORDS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count and ``n_near`` is its number of neighbors at edit distance 1. ``form`` is the most
    frequent neighbor, with ties broken by code-point order, and ``form_n`` is that neighbor's count. Both are null
    unless ``form_n`` is at least ``min_ratio`` times ``n``. ``root`` is the last word in the chain of forms.

    Null words and other columns are ignored, long words are not truncated, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"A form must be more frequent than its variants, so a ratio of {min_ratio} will not do"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    has_form = F.col("best_n") >= min_ratio * F.col("n")
    with_forms = find_near_words(
        write_and_measure(counts.filter(F.col("n") >= min_count)).rows, max_group
    ).withColumns(
        {
            "form": F.when(has_form, F.col("best")),
            "form_n": F.when(has_form, F.col("best_n")),
        }
    )
    words = write_and_measure(with_forms.drop("best", "best_n")).rows
    with_roots = _resolve_variant_roots(words).attach_to(words, "form", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_variant_roots(words: DataFrame) -> Stored:
    """Find the ``root`` of each ``form`` that is itself a variant. Pointer jumping doubles the hops each iteration."""
    text_bytes = F.octet_length(F.concat("form", "root"))
    edges = words.filter("form IS NOT NULL").selectExpr("word AS form", "form AS root")
    ancestors = write_and_measure(
        edges.join(words.select("form").distinct().hint("merge"), "form"), text_bytes
    )
    while True:
        next_hops = ancestors.select(
            F.col("form").alias("root"), F.col("root").alias("further")
        )
        joined = write_and_measure(
            next_hops.attach_to(ancestors.rows, "root", "left"), text_bytes
        )
        if joined.rows.filter("further IS NOT NULL").isEmpty():
            return ancestors
        ancestors = joined.select("form", F.coalesce("further", "root").alias("root"))
