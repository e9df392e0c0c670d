"""Distinguish random keys from identifiers with two character-level Markov chains, using only DataFrame operations.

One chain models random strings and the other ordinary identifiers. A token's evidence is the log-likelihood ratio
of its transitions under the two.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED
from ripplecast.llm.tables import sample_training_documents, text_or_empty

ALPHABET = string.ascii_letters + string.digits + "+/_-"
SYMBOL = "[A-Za-z0-9+/_-]"
MAX_SAMPLE_DOCUMENTS = 1_000
# Uniform smoothing weight, which bounds the evidence that a single rare transition can contribute.
UNIFORM_SHARE = 0.1

_FIRST = ord(min(ALPHABET))
_N_CODES = ord(max(ALPHABET)) - ord(min(ALPHABET)) + 1
# SQL expressions that format the lowercase words of ``phrase`` as an identifier, and the bytes of ``noise`` as a key.
_IDENTIFIER_STYLES = (
    "replace(phrase, ' ')",
    "replace(phrase, ' ', '_')",
    "concat('--', replace(phrase, ' ', '-'))",
    "concat('//', replace(phrase, ' ', '/'))",
    "replace(initcap(phrase), ' ')",
    "upper(replace(phrase, ' ', '_'))",
    "concat(replace(phrase, ' ', '_'), '_', crc32(noise))",
    "concat('__', replace(phrase, ' ', '_'), '__')",
)
_RANDOM_STYLES = (
    "lower(hex(noise))",
    "hex(noise)",
    "base64(noise)",
    "translate(base64(noise), '+/', '-_')",
    "translate(base64(noise), '+/', '')",
    "lower(translate(base64(noise), '+/', ''))",
    "upper(translate(base64(noise), '+/', ''))",
)


def bootstrap_samples(
    documents: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic training rows (``sample``, ``is_random``) from at most ``max_documents`` unlabelled documents.

    Short phrases are formatted as identifiers, so the identifier chain learns the languages of the corpus.
    The hash of each phrase, encoded like a key, is the corresponding random sample.
    """
    phrases = F.regexp_extract_all(
        text_or_empty(), F.lit("[A-Za-z]+(?: [A-Za-z]+){1,3}"), 0
    )
    df = sample_training_documents(documents, max_documents, seed).select(
        F.explode(phrases).alias("words")
    )
    df = (
        df.select(F.lower("words").alias("phrase"))
        .distinct()
        .withColumn("noise", F.unhex(F.sha1("phrase")))
    )

    def pick_style(styles: tuple[str, ...]) -> str:
        return f"elt(pmod(hash(noise), {len(styles)}) + 1, {', '.join(styles)})"

    stack_expr = f"stack(2, {pick_style(_IDENTIFIER_STYLES)}, false, {pick_style(_RANDOM_STYLES)}, true) AS (sample, is_random)"
    return df.selectExpr(stack_expr)


@dataclass(frozen=True)
class RandomnessModel:
    """``log_ratios`` maps each character bigram to its log-likelihood ratio (random vs. identifier), in nats."""

    log_ratios: dict[str, float]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both chains by counting the transitions in each ``sample``, grouped by its ``is_random`` label.

        Rows with a null and transitions outside ``ALPHABET`` are ignored, so at most ``2 * len(ALPHABET) ** 2`` rows
        are collected to the driver. A chain without samples is uniform.
        """
        bigrams = F.explode(
            F.regexp_extract_all("sample", F.lit(f"(?=({SYMBOL}{{2}}))"), 1)
        )
        labelled = samples.filter("is_random IS NOT NULL").select(
            "is_random", bigrams.alias("pair")
        )
        counts, totals = Counter(), Counter()
        for is_random, bigram, count in (
            labelled.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random, bigram] = count
            totals[is_random, bigram[0]] += count

        def log_probability(is_random: bool, bigram: str) -> float:
            probability = (counts[is_random, bigram] + 1 / len(ALPHABET)) / (
                totals[is_random, bigram[0]] + 1
            )
            return math.log(
                (1 - UNIFORM_SHARE) * probability + UNIFORM_SHARE / len(ALPHABET)
            )

        all_bigrams = (first + second for first in ALPHABET for second in ALPHABET)
        return cls(
            {
                bigram: log_probability(True, bigram) - log_probability(False, bigram)
                for bigram in all_bigrams
            }
        )

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token over ``ALPHABET``, in nats. Positive means it looks random."""
        symbols = [chr(_FIRST + code) for code in range(_N_CODES)]
        # Row 0 is the state before the first character. The table is parsed once, when the plan is optimised.
        ratios = (
            self.log_ratios.get(first + second, 0)
            for first in ["", *symbols]
            for second in symbols
        )
        lookup_table = F.split(
            F.lit(" ".join(f"{ratio:.4f}" for ratio in ratios)), " "
        ).cast("array<double>")

        def add_transition(state: Column, character: Column) -> Column:
            code = F.ascii(character) - _FIRST
            total = state["total"] + F.get(lookup_table, state["row"] * _N_CODES + code)
            return F.struct((code + 1).alias("row"), total.alias("total"))

        initial_state = F.struct(F.lit(0).alias("row"), F.lit(0.0).alias("total"))
        return F.aggregate(F.split(token, ""), initial_state, add_transition)["total"]
