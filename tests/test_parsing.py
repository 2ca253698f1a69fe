"""Tests for the number, timestamp, cell key and payload parsers. All malformed inputs are synthetic."""

import json
import math
import re
from datetime import datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hexcast.functions import payloads
from hexcast.functions.keys import cell_to_string, string_to_cell
from hexcast.functions.parsing import parse_number, parse_time
from tests.support import evaluate

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def check(spark, expression, expected: dict, input_type: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, input_type)))
        == expected
    )


def test_parse_number_matches_grammar_for_all_short_strings(spark):
    def reference_parse(text: str) -> float | None:
        well_formed = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if well_formed and math.isfinite(float(text)) else None

    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("09.-e xpd\t", repeat=length)
    ]
    check(
        spark, parse_number("value"), {text: reference_parse(text) for text in inputs}
    )


def test_parse_number_edge_cases(spark):
    valid = {
        "+1.5E+2": 150.0,
        "1e-999": 0.0,
        "1.7976931348623157e308": 1.7976931348623157e308,
        "0" * 500 + "7": 7.0,
    }
    invalid = [
        None,
        "NaN",
        "Infinity",
        "-inf",
        "1e309",
        "12,5",
        "1_0",
        "-97 dBm",
        "−101",
        "１",
        "0X1P3",
        "1F",
        "5\n",
    ]
    check(spark, parse_number("value"), valid | dict.fromkeys(invalid))


def test_parse_time_assumes_utc_unless_offset_is_given(spark):
    valid = {
        "2025-03-01T00:00:13.162Z": datetime(2025, 3, 1, 0, 0, 13, 162_000),
        " 2025-03-01 00:00:13 ": datetime(2025, 3, 1, 0, 0, 13),
        "2025-03-01T00:00:00+05:30": datetime(2025, 2, 28, 18, 30),
        "2024-02-29 23:59:59.999999-07:00": datetime(2024, 3, 1, 6, 59, 59, 999_999),
        "1970-01-01T00:00:00+01:00": datetime(1969, 12, 31, 23),
    }
    out_of_range = [
        "2025-02-29T00:00:00Z",
        "2025-13-01T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T10:00:60Z",
    ]
    invalid_formats = [
        None,
        "",
        "2025",
        "2025-03-01",
        "2025-3-1 1:2:3",
        "2025-03-01t10:00:00",
        "2025-03-01T10:00:00Z\n",
    ]
    invalid_suffixes = [
        f"2025-03-01T10:00:00{suffix}"
        for suffix in (".", ".1234567", " UTC", "+0530", "+05", "z")
    ]
    check(
        spark,
        parse_time("value"),
        valid | dict.fromkeys(out_of_range + invalid_formats + invalid_suffixes),
    )


def test_string_to_cell_parses_exactly_or_returns_null(spark):
    valid = {
        "8a2ab1072c97fff": 622247785664184319,
        " 0x8A2AB1072C97FFF ": 622247785664184319,
        "0" * 300 + "1": 1,
        "0": 0,
        "7fffffffffffffff": 2**63 - 1,
    }
    invalid = [
        None,
        "",
        " ",
        "0x",
        "8azz",
        "-1",
        "1 2",
        "0x 1",
        "1\n",
        "8000000000000000",
        "1" + "0" * 16,
        "１",
    ]
    check(spark, string_to_cell("value"), valid | dict.fromkeys(invalid))


def test_cell_to_string_pads_without_truncating(spark):
    check(
        spark,
        cell_to_string("value", 15),
        {255: "0000000000000ff", 2**63 - 1: "7" + "f" * 15, None: None},
        "long",
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2**63 - 1), min_size=20))
def test_cell_id_string_round_trip(spark, cell_ids):
    assert (
        evaluate(spark, string_to_cell(cell_to_string("value")), cell_ids, "long")
        == cell_ids
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1), min_size=5))
def test_request_json_round_trip(spark, requests):
    assert (
        evaluate(
            spark,
            payloads.decode_request(payloads.encode_request("value")),
            requests,
            "array<long>",
        )
        == requests
    )


def test_decode_request_returns_null_if_any_part_is_invalid(spark):
    def build_request(data: str, columns: str = '["cell_id"]') -> str:
        return f'{{"dataframe_split": {{"columns": {columns}, "data": {data}}}}}'

    payload = build_request("[[1], [-2]]")
    reordered = json.dumps(
        {
            "seal": {"data": 1},
            "dataframe_split": {"data": [[3]], "i": [], "columns": ["cell_id"]},
        }
    )
    valid = {
        payload: [1, -2],
        f"\n {payload}\t": [1, -2],
        reordered: [3],
        build_request("[[4]]", r'["cell_id"]'): [4],
    }
    invalid_entries = [
        "[]",
        "2",
        "null",
        "[null]",
        '["2"]',
        "[2.0]",
        "[2e0]",
        "[02]",
        "[true]",
        "[2, 3]",
        "{}",
    ]
    invalid = [
        build_request(f"[[1], {entry}, [3]]") for entry in [*invalid_entries, [2**63]]
    ]
    invalid += [
        build_request("[]"),
        build_request('"[[1]]"'),
        build_request("[[1]]", '["Cell_ID"]'),
        build_request("[[1]]", r'"[\"cell_id\"]"'),
    ]
    invalid += [
        None,
        "",
        payload[:-1],
        f"[{payload}]",
        payload.replace('"', "'"),
        payload.replace("dataframe", "Dataframe"),
    ]
    invalid += [
        payload + suffix
        for suffix in ("x", "}", "]}", payload, "," + payload, ',{"seal":0}]}')
    ]
    check(spark, payloads.decode_request("value"), valid | dict.fromkeys(invalid))


def test_responses_preserve_null_elements(spark):
    encoded = payloads.encode_response(col("value"))
    assert evaluate(spark, encoded, [[-91.5, None]], "array<double>") == [
        '{"predictions":[-91.5,null]}'
    ]
    assert evaluate(
        spark, payloads.decode_response(encoded), [[0.1 + 0.2, None]], "array<double>"
    ) == [[0.1 + 0.2, None]]
