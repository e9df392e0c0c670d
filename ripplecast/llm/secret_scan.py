"""Detect credentials in text, using regular expressions for known formats and a randomness score for other keys.

The scan is a single column expression, so it runs inside the JVM and needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripplecast.llm.randomness import SYMBOL, RandomnessModel
from ripplecast.llm.tables import text_or_empty

RANDOM_KIND = "random"
SPAN_FIELDS = ("kind", "start", "end", "value")
MIN_TOKEN_LENGTH, MIN_EVIDENCE = 16, 10.0


@dataclass(frozen=True)
class SecretPattern:
    """A secret format: leftmost non-overlapping ``pattern`` matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def accepts(self, match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_length
        )


# An assignment to a name such as password, a cloud access key id, and a long hexadecimal number.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)


def find_secrets(
    text: Column | str,
    model: RandomnessModel,
    patterns: tuple[SecretPattern, ...] = KNOWN_SECRET_PATTERNS,
    min_evidence: float = MIN_EVIDENCE,
) -> Column:
    """Return the secrets in a text as an array of structs with ``kind``, ``start``, ``end`` and ``value``.

    In addition to matches of ``patterns``, any token of ``MIN_TOKEN_LENGTH`` or more characters that scores at least
    ``min_evidence`` is reported as ``RANDOM_KIND``. Spans of different kinds may overlap. A span covers the whole
    match, in zero-based code points with an exclusive end. Spans are sorted by start, with ties broken by pattern
    order and random tokens last. Null or empty texts give an empty array, and long texts are scanned in full. The
    result depends on no other row or column, so duplicate rows get equal results and empty input gives empty output.
    """
    text, token_pattern = text_or_empty(text), f"{SYMBOL}{{{MIN_TOKEN_LENGTH},}}"
    detectors = [
        (pattern.kind, pattern.pattern, pattern.accepts) for pattern in patterns
    ]
    detectors.append(
        (
            RANDOM_KIND,
            token_pattern,
            lambda token: model.evidence(token) >= min_evidence,
        )
    )
    spans = F.concat(
        *(
            _find_accepted_matches(text, rank, *detector)
            for rank, detector in enumerate(detectors)
        )
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(*(span[name].alias(name) for name in SPAN_FIELDS)),
    )


def _find_accepted_matches(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    def locate_matches(matches: Column) -> Column:
        # Splitting on the pattern gives the gaps between the matches, and their lengths give the offsets.
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span), lambda span: predicate(span["value"])
        )
        return F.when(F.exists(matches, predicate), spans).otherwise(F.array())

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(rank),
            "kind": F.lit(kind),
            "end": end,
            "value": match,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # Bind the matches to a lambda variable so they are computed once, however often they are referenced.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(pattern), 0)), locate_matches
    )[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in log n passes. Appending to an array one element at a time would take quadratic time."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items)).cast("int")), items, add_shifted
        )

    return F.transform(F.array(values), scan)[0]
