"""Soft domain classification with naive Bayes over hashed words, using only DataFrame operations.

The model is a sparse table. A word's evidence for a domain is its log-likelihood ratio against the smoothed
probability it would have if unseen in that domain, so unseen words need no entry. Domains are grouped into panels
(fixed-width groups of columns), so one pass over the words aggregates many domains. The panel count is unbounded.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED, uniform
from ripplecast.functions.vectors import double_literal, vector_of
from ripplecast.llm.tables import Stored, document_key, write_and_measure, text_or_empty
from ripplecast.operators.small_tables import collect_bounded, create_small_dataframe

WORD_BUCKETS, DOMAINS_PER_PANEL = 2**16, 32
# Every document gets a posterior for every domain, so a higher label cardinality is treated as an error.
MAX_DOMAINS = 100_000
# Interpolation weight of the corpus-wide word frequencies used to smooth each domain's frequencies.
BACKGROUND_SHARE = 0.1


def _explode_words(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Split each text on whitespace into one row per token (at least one). Empty tokens get a null ``bucket``."""
    tokens = documents.select(
        *columns,
        F.posexplode(F.split(text_or_empty(), r"\s+")).alias("position", "word"),
    )
    return tokens.withColumn(
        "bucket",
        F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(WORD_BUCKETS))),
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes domain classifier.

    ``evidence`` has ``bucket``, ``panel`` and one column per domain in the panel. Every bucket has a row for panel 0.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: Stored

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        max_examples: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "DomainClassifier":
        """Train on ``text`` with labels from ``label_col``, such as source or language. Null labels are ignored.

        With ``max_examples``, word counts use at most roughly that many rows, sampled by ``doc_id``. Sampling is
        stratified, with an equal quota and at least one row per domain. Priors are always computed from all rows.
        """
        random_value = (
            uniform("domain examples", seed, "doc_id") if max_examples else F.lit(0.0)
        ).alias("draw")
        examples = train_df.select(
            "text", F.col(label_col).cast("string").alias("domain"), random_value
        ).dropna(subset="domain")
        stats = examples.groupBy("domain").agg(F.count("*"), F.min("draw"))
        stats = sorted(
            zip(*collect_bounded(stats, MAX_DOMAINS, "domains").to_pydict().values())
        )
        quota = (max_examples or 0) / max(len(stats), 1)
        thresholds = [
            (domain, domain_id, max(quota / n, min_draw))
            for domain_id, (domain, n, min_draw) in enumerate(stats)
        ]
        thresholds_df = F.broadcast(
            create_small_dataframe(
                train_df.sparkSession,
                thresholds,
                "domain string, number int, cut double",
            )
        )
        words = _explode_words(
            examples.join(thresholds_df, "domain").filter("draw <= cut"), "number"
        ).dropna(subset="bucket")
        evidence = _compute_evidence(
            write_and_measure(words.groupBy("number", "bucket").count()).rows,
            len(stats),
        )
        return cls(
            tuple(domain for domain, *_ in stats),
            tuple(math.log(n) for _, n, _ in stats),
            evidence,
        )

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return ``key``, ``n_rows``, ``n_tokens`` (word count) and ``posteriors`` (in ``domains`` order) per document.

        Words are far from independent, so their evidence is divided by the square root of the word count. A text with
        no words gets the priors. Rows with the same id (including null) and text are merged and counted in ``n_rows``.
        """
        keyed_docs = documents.select(document_key().alias("key"), "text").select(
            "key.*", "text"
        )
        sums = self._sums(
            _explode_words(keyed_docs, "doc_id", "text_hash").drop("word")
        ).withColumns(
            {
                "n_tokens": F.expr("n_words div n_rows"),
                "priors": vector_of(map(double_literal, self.log_priors)),
            }
        )
        scores = F.expr(
            "zip_with(sums, priors, (sum, prior) -> sum / n_rows / sqrt(greatest(n_tokens, 1)) + prior)"
        )
        # Aggregating over a one-element array evaluates array_max once rather than once per domain.
        odds = F.expr(
            "aggregate(array(array_max(scores)), scores, (all, top) -> transform(all, x -> exp(x - top)))"
        )
        posteriors = "aggregate(odds, 0D, (sum, x) -> sum + x, sum -> transform(odds, x -> x / sum)) AS posteriors"
        scored_docs = sums.withColumn("scores", scores).withColumn("odds", odds)
        return scored_docs.selectExpr(
            "struct(doc_id, text_hash) AS key", "n_rows", "n_tokens", posteriors
        )

    def _sums(self, words: DataFrame) -> DataFrame:
        """Aggregate words by document into ``n_rows``, ``n_words`` and per-domain evidence ``sums``."""
        evidence_cols = _panel_columns(len(self.domains))
        panel = F.coalesce("panel", F.lit(0)).alias("panel")
        panel_sums = (
            self.evidence.attach_to(words, "bucket", "left")
            .groupBy("doc_id", "text_hash", panel)
            .agg(
                F.count_if(F.col("position") == 0).alias("n_rows"),
                F.count("bucket").alias("n_words"),
                vector_of(f"coalesce(sum({name}), 0)" for name in evidence_cols).alias(
                    "sums"
                ),
            )
        )
        if len(evidence_cols) == len(self.domains):
            return panel_sums
        lookup_expr = f"try_element_at(panels, int(i div {len(evidence_cols)}))[i % {len(evidence_cols)}]"
        doc_panels = panel_sums.groupBy("doc_id", "text_hash").agg(
            *(F.max(name).alias(name) for name in ("n_rows", "n_words")),
            F.expr("map_from_entries(collect_list(struct(panel, sums))) AS panels"),
        )
        sums = F.expr(
            f"transform(sequence(0, {len(self.domains) - 1}), i -> coalesce({lookup_expr}, 0))"
        )
        return doc_panels.withColumn("sums", sums)


def _panel_columns(n_domains: int) -> list[str]:
    return [f"evidence_{index}" for index in range(min(n_domains, DOMAINS_PER_PANEL))]


def _compute_evidence(counts: DataFrame, n_domains: int) -> Stored:
    """Build the evidence table from the ``count`` per word ``bucket`` and domain id (``number``)."""
    totals = dict(counts.groupBy("number").sum("count").collect())
    domain_freq = (
        F.col("count")
        / vector_of(f"{totals.get(domain_id, 0)}D" for domain_id in range(n_domains))[
            F.col("number")
        ]
    )
    background = counts.groupBy("bucket").agg(
        (F.sum("count") / max(sum(totals.values()), 1)).alias("overall")
    )
    log_ratio = F.log1p(
        (1 - BACKGROUND_SHARE) * domain_freq / (BACKGROUND_SHARE * F.col("overall"))
    )
    entries = counts.join(background.hint("merge"), "bucket").select(
        "bucket", "number", log_ratio.alias("gain")
    )
    panel = F.expr(f"int(number div {DOMAINS_PER_PANEL}) AS panel")
    pivot_cols = [
        F.expr(f"max(if(number % {DOMAINS_PER_PANEL} = {index}, gain, 0)) AS {name}")
        for index, name in enumerate(_panel_columns(max(n_domains, 1)))
    ]
    return write_and_measure(
        entries.union(background.selectExpr("bucket", "0", "0D"))
        .groupBy("bucket", panel)
        .agg(*pivot_cols)
    )
