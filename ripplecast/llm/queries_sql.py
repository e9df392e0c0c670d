"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_LOWERCASE_TEXT = ascii_lower("coalesce(text, '')")

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
        FROM words WHERE len(words) > 0
    ) AS listed(doc_id, shingle)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id, url, {ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict, url
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TURN_LISTS = """
SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role, sha256(text)) AS turns
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
GROUP BY conv_id
"""


def trie_report_sql(turn_lists_sql: str) -> str:
    """Build the prefix trie report query from a subquery such as ``TURN_LISTS``."""
    return f"""
WITH lists AS ({turn_lists_sql}), beginnings AS (
    SELECT conv_id, turns[:depth] AS beginning, depth = len(turns) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM lists)
), nodes AS (
    SELECT beginning, min(conv_id) AS conv_id, count(*) AS n_convs, bool_and(ends) AS is_leaf,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
    FROM beginnings GROUP BY beginning
), subtrees AS (
    SELECT beginning[:depth] AS top, count(*) FILTER (len(beginning) = depth + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves,
           coalesce(sum((n_convs - 1) * strlen(beginning[-1].text)), 0)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(len(beginning) + 1)) AS depth FROM nodes) GROUP BY top
)
SELECT node.conv_id, len(top) AS depth, if(len(top) > 0, parent.conv_id, NULL) AS parent_conv_id, node.n_convs,
       n_children, n_leaves, saved_tokens, node.ends_sha256
FROM subtrees JOIN nodes AS node ON node.beginning = top JOIN nodes AS parent ON parent.beginning = top[:-2]
"""


SHARED_PREFIXES = trie_report_sql(TURN_LISTS)

LETTER_RUNS = f"SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[a-z\u00c0-\u00ff]+')) AS word FROM documents"


def spelling_variants_sql(occurrences_sql: str) -> str:
    """Build the spelling variants query from a subquery such as ``LETTER_RUNS``.

    Two words are neighbours if deleting a letter from one, or from the same position in both, makes them equal.
    """
    return f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({occurrences_sql}) WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), deletions AS (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near(word, other) AS (
    SELECT DISTINCT * FROM (
        SELECT one.word, other.word FROM deletions AS one JOIN deletions AS other USING (place, rest)
        UNION ALL SELECT word, rest FROM deletions
        UNION ALL SELECT rest, word FROM deletions
    )
), nearest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON words.word = other WHERE near.word <> other GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 2 * n, best, NULL) AS form,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN nearest USING (word)
), roots(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""


WORD_FORMS = spelling_variants_sql(LETTER_RUNS)
