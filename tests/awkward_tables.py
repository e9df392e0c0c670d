"""Add edge-case rows to the test tables. All added data, including the malformed lines, is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from ripplecast.queries.tables import SCHEMAS
from ripplecast.schema import LOG_FIELDS, NUMBER, TARGETS
from tests.support import DEFAULT_ROW, make_line

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
# The last two tokens sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TOKENS = ["007", "7", "Été", "a'b\\c", "～", "\U0001f600"]


def _make_edge_case_log_rows(rows: list[dict]) -> list[dict]:
    numeric_fields = [
        name for name, field_type in LOG_FIELDS.items() if field_type == NUMBER
    ]
    overrides = [
        dict.fromkeys(set(LOG_FIELDS) - {"tweet_id", "reader_id"}),
        dict.fromkeys(numeric_fields, 0),
        dict.fromkeys(numeric_fields, -1_500_001),
        {
            "author_created": LARGEST,
            "reader_created": SMALLEST,
            "author_followers": LARGEST,
        },
        {
            "author_created": SMALLEST,
            "reader_created": 5,
            "author_followers": SMALLEST,
            "author_following": -1,
        },
        {
            "text_tokens": " \t \t",
            "links": "\t\t",
            "media": "PhotoPhoto\tGif\tGIFs",
            "tweet_type": "",
        },
        {
            "text_tokens": " ".join(EDGE_CASE_TOKENS * 2),
            "links": " ",
            "language_id": "",
            "author_id": "",
        },
        {"text_tokens": "101\n102\tno break\t102", "tweet_type": "Quote "},
        {"text_tokens": "\t".join(row["text_tokens"] or "" for row in rows[:100])},
        *([rows[-1]] * (len(rows) // 2)),
    ]
    return [
        DEFAULT_ROW | override | {"row_id": -(2**40) * i}
        for i, override in enumerate(overrides)
    ]


def _make_edge_case_predictions(log_rows: list[dict]) -> list[dict]:
    scores = [float("nan"), float("inf"), -0.0, 0.0, 1.0, None, 5e-324, 0.25]
    scored_rows = [
        *zip(log_rows[: len(scores)], scores),
        (log_rows[0], 0.5),
        (DEFAULT_ROW, 0.75),
        *([(log_rows[-1], 0.125)] * 170),
    ]
    return [
        {
            "tweet_id": row["tweet_id"],
            "reader_id": row["reader_id"],
            "model_name": "odd model",
        }
        | {target.prediction: score for target in TARGETS}
        for row, score in scored_rows
    ]


def _make_edge_case_lines() -> list[dict]:
    lines = [
        make_line(),
        make_line(),
        f" \t{make_line(like_ts=1)} \r",
        make_line(text_tokens='"quoted" Été', tweet_id='a,"b"', tweet_ts=-1),
        make_line(tweet_ts="1 "),
        make_line(tweet_ts="١٢"),
        make_line(tweet_ts="+1"),
        make_line(tweet_ts="-"),
        make_line(tweet_ts="9" * 18, author_created="-" + "9" * 18),
        make_line(tweet_ts="9" * 19),
        make_line(like_ts="soon"),
        make_line(author_verified="t", reader_id=None),
        "\x01" * 23,
        " \t\r",
    ]
    file_names = [
        "part-00011",
        "part-00011.lzo",
        "part-00013.lzo",
        "Part-00012",
        "part-000120",
        "part-00012 ",
    ]
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    ] * 2


def write_edge_case_tables(source: str, destination: str) -> None:
    tables = {name: pq.read_table(f"{source}/{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}

    rows["past_predictions"] += _make_edge_case_predictions(rows["train_log"])
    for log_name in ("train_log", "test_log"):
        rows[log_name] += _make_edge_case_log_rows(rows[log_name])
    rows["log_lines"] += _make_edge_case_lines()
    rows["word_vectors"] = [
        row for row in rows["word_vectors"] if row["token"] not in EDGE_CASE_TOKENS
    ] + [
        row | {"token": token, "token_id": 2**40 + row["token_id"]}
        for row, token in zip(rows["word_vectors"], EDGE_CASE_TOKENS)
    ]
    for unit in rows["network_weights"][::50]:
        unit["norm_scale"] = None
    for centroid in rows["cluster_centres"]:
        centroid["cluster_id"] = 2**40 - 3 * centroid["cluster_id"]
    rows["language_ranks"].append({"language_id": "e", "language_rank": 4})

    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name][::-1], table.schema),
            f"{destination}/{name}.parquet",
        )
