"""Test URL rule matching against a brute-force reference. All URLs and rules are synthetic."""

import random
import re

import pytest

from ripplecast.llm import queries, queries_sql
from ripplecast.llm.url_rules import ALLOW, BLOCK, UrlRules
from ripplecast.operators.small_tables import create_small_dataframe
from tests.llm.corpus import (
    to_multiset,
    ascii_lower,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def reference_verdict(url, rules, default=ALLOW):
    without_scheme = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", without_scheme).groups()
    host = ascii_lower(host)
    matches = [
        (len(suffix + prefix), verdict == BLOCK, len(suffix), suffix + prefix, verdict)
        for suffix, prefix, verdict in rules
        if (not suffix or f".{host}".endswith(f".{suffix}")) and path.startswith(prefix)
    ]
    return host, path, *(max(matches)[3:] if matches else (None, default))


def make_rules(spark, rules, **options):
    return UrlRules.of(
        create_small_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        **options,
    )


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string").coalesce(3)
    )


@pytest.mark.usefixtures("either_lookup")
def test_random_rules_match_brute_force_despite_prefix_collisions(spark):
    rng = random.Random(0)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length):
        return f"/{''.join(rng.choices('xy/', k=max_length))}"[
            : rng.randint(0, max_length)
        ]

    rules = [
        (generate_host(3), generate_path(6), rng.choice([ALLOW, BLOCK]))
        for _ in range(60)
    ] + [("", "/yy", BLOCK)]
    rows = [
        (n, f"http://{generate_host(5) if n % 3 else 'a.b'}{generate_path(9)}")
        for n in range(3_000)
    ]
    expected = [(n, *reference_verdict(url, rules, BLOCK), url) for n, url in rows]
    assert len({rule for *_, rule, _, _ in expected}) > 30
    assert to_multiset(
        make_rules(spark, rules, default=BLOCK, prefix_bytes=1).judge(
            make_pages(spark, rows)
        )
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "net/",
        "://",
        "://net/",
        "x://NET",
        "a://ÉXAMPLE.Net/EN/",
        "a://myexample.net/en/",
        "a://.net/",
    ]
    urls += [
        "a://example.net/en",
        "a://example.net?/en/",
        "a://b.net:80/",
        "a://b.org#://net/",
        "a://b\n.net/\n/?q",
    ]
    urls += [f"http://{'a.' * 50_000}example.com/de/{'b/' * 50_000}"]
    rows = [
        *enumerate(urls),
        (None, "a://org/fr/"),
        (None, None),
        (1, "a://net/"),
        (1, "a://net/"),
    ]
    verdicts = make_rules(spark, queries.URL_RULES).judge(make_pages(spark, rows))
    assert to_multiset(verdicts) == to_multiset(
        (n, *reference_verdict(url, queries.URL_RULES), url) for n, url in rows
    )


def test_block_takes_precedence_on_ties_and_nulls_are_wildcards(spark):
    rules = [
        ("A.b", "/", ALLOW),
        ("b", "/x/", BLOCK),
        ("c", None, ALLOW),
        ("c", "", BLOCK),
        (None, "/secret", BLOCK),
    ]
    verdicts = make_rules(spark, rules).judge(
        make_pages(spark, enumerate(["s://a.b/x/", "s://c", "s://d/secrets"]))
    )
    assert [row[3:5] for row in sorted(verdicts.collect())] == [
        ("b/x/", BLOCK),
        ("c", BLOCK),
        ("/secret", BLOCK),
    ]


def test_filter_normalizes_hosts_and_preserves_columns(spark):
    pages = make_pages(
        spark, enumerate(["s://u:p@a.net:80/x", "s://a.net.", "s://a.net@a.org/", None])
    )
    allowed = make_rules(spark, queries.URL_RULES).allowed(pages)
    assert allowed.columns == pages.columns and to_multiset(allowed) == to_multiset(
        pages.filter("page_id > 1")
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert make_rules(spark, queries.URL_RULES).judge(make_pages(spark, [])).isEmpty()
    assert make_rules(spark, []).judge(make_pages(spark, [(1, "s://a/")])).first()[
        3:5
    ] == (None, ALLOW)


@pytest.mark.parametrize(
    "rule",
    [("a/b", "/", BLOCK), ("a", "b", BLOCK), ("a", "/", "maybe"), ("a", "/", None)],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="slash"):
        make_rules(spark, [rule])


def test_query_matches_reference_sql_without_page_shuffle_or_python_udfs(spark, small):
    verdicts = queries.url_verdicts(spark, small)
    assert_same_rows(
        verdicts.toArrow(), run_corpus_sql(small, queries_sql.URL_VERDICTS)
    )
    assert not re.search(
        "Python|Arrow|hashpartitioning|NestedLoop|html", get_executed_plan(verdicts)
    )
