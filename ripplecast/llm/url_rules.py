"""URL filtering by hashed host suffixes and path prefixes, using only DataFrame operations.

A rule is a host and a path, such as ``example.org/forum/``. It matches URLs on that host or any subdomain whose path
starts with the rule's path. To avoid a cross join, each URL is expanded into the few expressions that could equal a
rule. These are equi-joined to the rules on a SHA-256 prefix, which is small enough to broadcast even for millions of
rules. The few remaining candidates are verified against the full digest, and the longest matching rule wins.

Only a URL's scope, the part that rules can match, is expanded. Scopes are deduplicated first, so a hot host costs
one row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.tables import Stored, ascii_lower, write_and_measure, text_or_empty

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES, DIGEST_BYTES = 4, 32
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_CLEANUP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"


def split_url(url: Column | str, normalize: bool = False) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``.

    With ``normalize``, strip the user info, port and trailing dot from the host and replace an empty path with ``/``,
    so that none of these can be used to bypass a rule.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if normalize:
        host = F.regexp_replace(host, _HOST_CLEANUP_PATTERN, "")
        path = F.when(path == "", "/").otherwise(path)
    return ascii_lower(host), path


@dataclass(frozen=True)
class UrlRules:
    """A rule set of any size, with the distinct host label counts and path lengths of its rules.

    Among rules of equal length, a block rule takes precedence, then the one with the longer host. Unmatched URLs,
    which usually include null and empty ones, get the ``default`` verdict. URLs are parsed in full regardless of
    length. Each row is evaluated independently, even if its id or the whole row is null or duplicated. Other columns
    have no effect, whatever their names, and empty input produces empty output.
    """

    rules: Stored
    prefixes: Stored
    prefix_bytes: int
    label_counts: list[int]
    folder_lengths: list[int]
    other_lengths: list[int]
    default: str

    @classmethod
    def of(
        cls, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = PREFIX_BYTES
    ) -> "UrlRules":
        """Build a rule set from ``host``, ``path`` and ``verdict``. A null or empty host or path is a wildcard."""
        normalized = rules.withColumns(
            {"host": ascii_lower(text_or_empty("host")), "path": text_or_empty("path")}
        )
        is_valid = (
            ~F.col("host").contains("/")
            & F.col("path").rlike(r"^(/|\z)")
            & F.col("verdict").isin(ALLOW, BLOCK)
        )
        n_invalid, *distinct_lengths = normalized.select(
            F.count("*") - F.count_if(is_valid),
            F.expr("collect_set(if(host = '', 0, regexp_count(host, '[.]') + 1))"),
            F.expr("collect_set(length(path)) FILTER (WHERE endswith(path, '/'))"),
            F.expr("collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))"),
        ).first()
        if n_invalid or default not in (ALLOW, BLOCK):
            raise ValueError(
                f"A host has no slash, a path begins with one, and a verdict is {ALLOW} or {BLOCK}"
            )

        grouped = normalized.groupBy(
            F.concat("host", "path").alias("rule"),
            F.length("host").alias("host_length"),
        )
        hashed = grouped.agg(F.max("verdict").alias("verdict")).withColumn(
            "digest", _sha256(F.col("rule"))
        )
        table = write_and_measure(hashed, F.octet_length("rule") + DIGEST_BYTES)
        prefixes = write_and_measure(
            table.rows.select(
                F.substring("digest", 1, prefix_bytes).alias("prefix")
            ).distinct()
        )
        return cls(
            table, prefixes, prefix_bytes, *map(sorted, distinct_lengths), default
        )

    def judge(self, pages: DataFrame, normalize: bool = False) -> DataFrame:
        """Return each row's ``page_id``, ``host``, ``path``, winning ``rule`` (or null), ``verdict`` and ``url``."""
        verdicts = self._judged(pages.select("page_id", "url"), normalize)
        return verdicts.select(
            "row.page_id", "host", "path", "rule", "verdict", "row.url"
        )

    def allowed(self, pages: DataFrame, normalize: bool = True) -> DataFrame:
        """Filter to rows whose ``url`` is allowed, keeping all columns."""
        return (
            self._judged(pages, normalize)
            .filter(F.col("verdict") == ALLOW)
            .select("row.*")
        )

    def _judged(self, pages: DataFrame, normalize: bool) -> DataFrame:
        host, path = split_url("url", normalize)
        max_path_length = max(self.folder_lengths + self.other_lengths, default=0)
        scope = F.struct(
            F.substring_index("host", ".", -max(self.label_counts, default=0)).alias(
                "host"
            ),
            F.left("path", F.lit(max_path_length)).alias("path"),
        )
        parsed_df = pages.select(
            F.struct("*").alias("row"), host.alias("host"), path.alias("path")
        )
        scoped_df = parsed_df.withColumn("scope", scope)
        verdicts = self._decisions(scoped_df.select("scope").distinct()).attach_to(
            scoped_df, "scope", "left"
        )
        return verdicts.withColumn(
            "verdict", F.coalesce("verdict", F.lit(self.default))
        )

    def _decisions(self, scopes: DataFrame) -> Stored:
        """Return the highest-precedence ``rule`` and its ``verdict`` for each ``scope`` that matches a rule."""
        hashed = self._expressions(scopes).select(
            "scope", _sha256(F.col("expression")).alias("digest")
        )
        hashed = hashed.withColumn(
            "prefix", F.substring("digest", 1, self.prefix_bytes)
        )
        candidates = write_and_measure(self.prefixes.attach_to(hashed, "prefix")).rows
        precedence = F.struct(F.length("rule"), "verdict", "host_length", "rule")
        best_matches = (
            self.rules.attach_to(candidates, "digest")
            .groupBy("scope")
            .agg(F.max(precedence).alias("winner"))
        )
        text_bytes = F.octet_length(F.concat("scope.host", "scope.path", "rule"))
        return write_and_measure(
            best_matches.select("scope", "winner.rule", "winner.verdict"), text_bytes
        )

    def _expressions(self, scopes: DataFrame) -> DataFrame:
        """Expand each scope into host suffix and path prefix combinations, limited to lengths used by the rules."""
        host = F.col("scope.host")
        path = F.col("scope.path")
        dot = F.lit(".")
        suffixes = F.transform(
            _int_array_literal(self.label_counts),
            lambda n: F.call_function("substring_index", host, dot, -n),
        )
        folder_lengths = F.filter(
            _int_array_literal(self.folder_lengths),
            lambda n: F.substring(path, n, 1) == "/",
        )
        other_lengths = F.filter(
            _int_array_literal(self.other_lengths), lambda n: n <= F.length(path)
        )
        prefixes = F.transform(
            F.concat(folder_lengths, other_lengths), lambda n: F.left(path, n)
        )
        expanded = scopes.select(
            "scope",
            prefixes.alias("paths"),
            F.explode(F.array_distinct(suffixes)).alias("host"),
        )
        expanded = expanded.select("scope", "host", F.explode("paths").alias("path"))
        return expanded.select("scope", F.concat("host", "path").alias("expression"))


def _sha256(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _int_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<int>")
