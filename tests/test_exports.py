"""Tests for loading CSV and JSON Lines exports. All malformed records here are synthetic."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_sorted_rows, write_rows
from tiercast.jobs.ingestion import load_exports
from tiercast.plans import ingestion
from tiercast.sources.schemas import EXPORT_NAMES, EXPORT_RECORDS

VALID_FIELDS = ["7", "8", "2018-03-11 02:30:00", "9", "1.5", "20", "north"]
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "NaN",
        " NaN ",
        "nan",
        "Infinity",
        "null",
        "+5",
        "-0",
        "007",
        " 5 ",
        "\t5",
        "5 5",
        "５",
        "1e2",
        "0x1F",
    ],
    *[
        "5.",
        ".5",
        "5.0",
        "1,5",
        "0.0005",
        "-0.00005",
        "0.00049999999999999999999",
        "0." + "3" * 60,
        "0" * 50 + "1",
    ],
    *[
        "999999999.9994",
        "999999999.9995",
        "9999999999.99995",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9" * 50,
    ],
    *[
        "2018-02-28",
        "2018-02-29",
        "2016-02-29T23:59:59.999999",
        "2018-01-01 00:00:00.1234567",
        "2018-01-01 24:00:00",
    ],
    *[
        "2018-01-01 10:00",
        "2018-1-1",
        "2018",
        "0000-01-01",
        "0001-01-01",
        "2018-01-01T10:00:00Z",
        "1582-10-10",
    ],
    *[
        'say "hi"',
        "a,b",
        " padded ",
        "=marked",
        "back\\slash",
        "true",
        '":1',
        "$1",
        "Велмора",
    ],
]
JSON_VALUES = [
    *["null", "true", "[]", '{"group":"x"}', '[1,"a",{"b":2}]'],
    *["NaN", "1e2", "12.0", "012", "-", "'x'", "1.50"],
]


def load(spark, folder, bodies, export_format):
    records = [
        (i, f"orders.{export_format}", i + 2, body) for i, body in enumerate(bodies)
    ]
    return load_exports(
        spark,
        write_rows(folder / "in.parquet", records, EXPORT_RECORDS),
        str(folder),
        export_format,
    )


def substitute_each_field(values):
    return [
        [*VALID_FIELDS[:i], value, *VALID_FIELDS[i + 1 :]]
        for i in range(7)
        for value in values
    ]


def generate_corrupted_records(bodies, alphabet, n=3000):
    rng = Random(1)
    for body in rng.choices(bodies, k=n):
        offset = rng.randrange(len(body) + 1)
        yield body[:offset] + rng.choice(["", *alphabet]) + body[
            offset + rng.choice([0, 0, 1, 3, 999]) :
        ]


def assert_matches(result, bodies, parse):
    expected = [(i, *line) for i, line in enumerate(map(parse, bodies)) if line]
    assert {
        bodies[row[0]] for row in set(to_sorted_rows(result.lines)) ^ set(expected)
    } == set()
    assert result.quarantine.count() == len(bodies) - len(expected)


def test_csv_matches_standard_parser_on_edge_cases_and_malformed_records(
    spark, tmp_path
):
    quoted = ['"' + text.replace('"', '""') + '"' for text in EDGE_CASE_TEXTS]
    bodies = [
        ",".join(fields) for fields in substitute_each_field(EDGE_CASE_TEXTS + quoted)
    ]
    bodies += generate_corrupted_records(bodies, '",. -')
    assert_matches(load(spark, tmp_path, bodies, "csv"), bodies, brute_force.csv_line)


def test_json_matches_standard_parser_on_edge_cases_and_malformed_records(
    spark, tmp_path
):
    valid = json.dumps(dict(zip(EXPORT_NAMES.values(), VALID_FIELDS, strict=True)))
    values = [*map(json.dumps, EDGE_CASE_TEXTS), *EDGE_CASE_TEXTS, *JSON_VALUES]
    bodies = [
        f'{valid[:-1]},"{key}" : {value}}}'
        for key in [*EXPORT_NAMES.values(), "Group"]
        for value in values
    ]
    bodies += [
        "{}",
        " {} ",
        "",
        "null",
        "5",
        '"text"',
        f"[{valid}]",
        valid * 2,
        f"{valid},{valid}",
        f"{valid} done",
    ]
    bodies += [
        f'{valid},{{"order_id":"end"}}]',
        f"{valid}]",
        "{1:2}",
        '{"gr\\u006fup":"\\u00e9\\n"}',
    ]
    bodies += generate_corrupted_records(bodies, '"{}[],:\\ 0e')
    assert_matches(
        load(spark, tmp_path, bodies, "jsonl"), bodies, brute_force.json_line
    )


@pytest.mark.parametrize(
    ("export_format", "body", "reason"),
    [
        ("csv", '1,2,2018-01-01,3,1,1,"north', "broken_quotes"),
        ("csv", "1,2,2018-01-01", "wrong_field_count"),
        ("csv", "1,2,2018-02-30,3,many,1,north", "untypable_created"),
        ("jsonl", '{"order_id": 1', "not_a_json_object"),
        ("jsonl", '{"group": true}', "neither_text_nor_number"),
    ],
)
def test_quarantine_includes_file_line_and_reason(
    spark, tmp_path, export_format, body, reason
):
    result = load(spark, tmp_path, [body], export_format)
    assert to_sorted_rows(result.quarantine) == [
        (0, f"orders.{export_format}", 2, body, reason)
    ]
    assert result.lines.isEmpty()


def test_long_fields_are_not_truncated(spark, tmp_path):
    market = 'a "b", c: 1 ' * 30_000
    expected = [(0, 1, None, datetime(2018, 1, 1), None, Decimal(2), None, market)]
    csv_record = '1,,2018-01-01,,2,,"' + market.replace('"', '""') + '"'
    json_record = json.dumps(
        {
            "group": market,
            "order_id": 1,
            "created": "2018-01-01",
            "ordereditem_quantity": 2,
        }
    )
    assert to_sorted_rows(load(spark, tmp_path, [csv_record], "csv").lines) == expected
    assert (
        to_sorted_rows(load(spark, tmp_path, [json_record], "jsonl").lines) == expected
    )


@pytest.mark.parametrize(
    ("query", "suffix", "parse"),
    [
        (ingestion.load_csv_exports, ".csv", brute_force.csv_line),
        (ingestion.load_json_exports, ".jsonl", brute_force.json_line),
    ],
)
def test_sample_exports_match_standard_parser(
    spark, medium_tables, query, suffix, parse
):
    records = to_sorted_rows(pq.read_table(f"{medium_tables}/export_records.parquet"))
    parsed = [
        (record_id, parse(body))
        for record_id, file_name, _, body in records
        if file_name.endswith(suffix)
    ]
    assert_same_rows(
        query(spark, medium_tables),
        [(record_id, *line) for record_id, line in parsed if line],
    )


def test_quarantine_summary_counts_all_rejections(spark, small_tables):
    rejection_counts = Counter()
    for _, file_name, line_no, body in to_sorted_rows(
        pq.read_table(f"{small_tables}/export_records.parquet")
    ):
        if file_name.endswith(".jsonl"):
            rejection_counts["jsonl"] += not brute_force.json_line(body)
        elif line_no > 1:
            rejection_counts["csv"] += not brute_force.csv_line(body)
    for file in ingestion.validate_workbooks(spark, small_tables).collect():
        rejection_counts["xlsx"] += file.bad_rows + (file.status != "ok")
    summary_df = ingestion.quarantine_summary(spark, small_tables)
    assert_same_rows(
        summary_df.groupBy("export_format").sum("rejections"),
        (+rejection_counts).items(),
    )
