"""Tests for validating and unnesting archive API responses, using synthetic, often malformed bodies."""

import json
import math
import os
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException

from fareweather.sources.answer_files import read_response_files
from fareweather.sources.answers import (
    MEASURE_COLUMNS,
    extract_daily_reports,
    judge_answers,
)
from tests.compare import assert_same_rows
from tests.samples import make_response, make_response_body, make_df

DAYS = ["2023-07-01", "2023-07-02"]
VALID_BODY = make_response_body(DAYS)


def _make_body_with_rain(text: str) -> str:
    """Build a response body with ``text`` inserted verbatim as the ``rain_sum`` value."""
    return make_response_body(DAYS, rain_sum="?").replace('"?"', text)


BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        f" \n{json.dumps(json.loads(VALID_BODY), indent=2, sort_keys=True)}\r\n",
        make_response_body(DAYS, humidity=["high"]),
        make_response_body(DAYS, rain_sum=[None, None], weather_code=[None, -3]),
        make_response_body(DAYS, rain_sum=[1, 2.5, 3]),
        make_response_body(
            DAYS, rain_sum=[1, 2.5, "surplus", {}], weather_code=[1, 2, 0.5]
        ),
        make_response_body(["2024-02-29"]),
        _make_body_with_rain("[1e2, -0.5E-1]"),
        _make_body_with_rain('[1.0, 1e308, {"a": 1, "a": 2}, 1e400, "\\":"]'),
        make_response_body(DAYS, weather_code=[2**63 - 1, -(2**63), 2**63]),
        _make_body_with_rain("[123456789012345678901234567890, 0]"),
        VALID_BODY.replace("{", '{"checksum": "its own", "misfit": 1, ', 1),
    ],
    "bad_json": [
        None,
        "",
        "  ",
        "null",
        "17",
        '"text"',
        "<html>Bad gateway</html>",
        VALID_BODY[:-1],
        VALID_BODY + "}",
        VALID_BODY + " trailing",
        VALID_BODY + VALID_BODY,
        f"{VALID_BODY},{VALID_BODY}",
        f"[{VALID_BODY}]",
        VALID_BODY + "]}",
        VALID_BODY.replace('"', "'"),
        _make_body_with_rain("[NaN, 1]"),
        _make_body_with_rain("[01, 1]"),
        _make_body_with_rain("[1, 1,]"),
    ],
    "empty": [
        "{}",
        '{"daily": null}',
        '{"daily": {}}',
        '{"daily": [1]}',
        '{"daily": "closed"}',
        '{"daily": {"time": "2023-07-01"}}',
        '{"daily": {"time": "[\\"2023-07-01\\"]"}}',
        '{"daily": {"time": null}}',
        make_response_body([]),
        VALID_BODY.replace("daily", "Daily"),
        VALID_BODY.replace("time", "TIME"),
    ],
    "short_array": [
        make_response_body(DAYS, rain_sum=[1]),
        make_response_body(DAYS, rain_sum=None),
        make_response_body(DAYS, rain_sum=1),
        make_response_body(DAYS, rain_sum=""),
        make_response_body(DAYS, rain_sum="[1, 2]"),
        make_response_body(DAYS, rain_sum={"0": 1, "1": 2}),
        make_response_body(["never", "never"], rain_sum=["wet"]),
        VALID_BODY.replace("rain_sum", "Rain_Sum"),
    ],
    "bad_value": [
        *(
            make_response_body([day])
            for day in (None, 20230701, True, ["2023-07-01"], "", "2023-02-29")
        ),
        *(
            make_response_body([day])
            for day in ("2023-7-1", "2023-07-01T00:00", " 2023-07-01", "2023-07-01\n")
        ),
        *(
            make_response_body(DAYS, rain_sum=[1, value])
            for value in ("1.5", "", "NaN", "INF", True, [], {})
        ),
        *(
            make_response_body(DAYS, weather_code=[1, value])
            for value in (1.5, 3.0, "3", 2**63)
        ),
        make_response_body(DAYS[:1] * 2, rain_sum=["wet", 1]),
        *map(
            _make_body_with_rain,
            ('[1, {"a": 1, "a": 2}]', "[1, 1e400]", '[-1e400, 1, "surplus"]'),
        ),
    ],
    "repeated_date": [
        make_response_body(DAYS * 2),
        make_response_body(DAYS[:1] * 2, rain_sum=[1, 2, "surplus"]),
    ],
}


def _validate_payloads(spark, responses):
    return judge_answers(make_df(spark, "weather_payloads", responses))


def test_assigns_first_matching_status_to_each_body(spark):
    expected = {
        body: status for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    }
    responses = [make_response(i, *DAYS, body=body) for i, body in enumerate(expected)]
    assert (
        dict(_validate_payloads(spark, responses).select("body", "status").collect())
        == expected
    )


def _is_iso_date(value) -> bool:
    try:
        return date.fromisoformat(value).isoformat() == value
    except (TypeError, ValueError):
        return False


def _expected_status(text: str) -> str:
    try:
        # int() raises on NaN and Infinity, which strict JSON parsing should reject.
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict):
        return "bad_json"
    daily = document["daily"] if isinstance(document.get("daily"), dict) else {}
    arrays = {
        name: values for name, values in daily.items() if isinstance(values, list)
    }
    if not (days := arrays.get("time")):
        return "empty"
    if any(len(arrays.get(name, [])) < len(days) for name in MEASURE_COLUMNS):
        return "short_array"
    for name in MEASURE_COLUMNS:
        allowed_types = (
            {type(None), int} if name == "weather_code" else {type(None), int, float}
        )
        if not set(map(type, arrays[name][: len(days)])) <= allowed_types:
            return "bad_value"
        numbers = [value for value in arrays[name][: len(days)] if value is not None]
        is_in_range = (
            range(-(2**63), 2**63).__contains__
            if name == "weather_code"
            else math.isfinite
        )
        if not all(map(is_in_range, numbers)):
            return "bad_value"
    if not all(map(_is_iso_date, days)):
        return "bad_value"
    return "ok" if len(set(days)) == len(days) else "repeated_date"


def test_status_of_fuzzed_bodies_matches_strict_parser(spark):
    rng = random.Random(0)
    fragments = [
        *"{}[],:\"'\\01.-+e x\t",
        "",
        "",
        "null",
        "true",
        '"a"',
        "[]",
        "{}",
        "1,",
        "é",
    ]
    bodies = set()
    while len(bodies) < 5_000:
        body = rng.choice(BODIES_BY_STATUS["ok"])
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.choice([0, 1, 1, 3]) :]
            )
        bodies.add(body)
    responses = [make_response(i, *DAYS, body=body) for i, body in enumerate(bodies)]
    for body, status in (
        _validate_payloads(spark, responses).select("body", "status").collect()
    ):
        assert status == _expected_status(body), body


def test_rejects_failed_request_despite_valid_body(spark):
    expected = {
        None: "http_error",
        200: "ok",
        399: "ok",
        400: "http_error",
        503: "http_error",
    }
    responses = [
        make_response(i, *DAYS, http_status=code) for i, code in enumerate(expected)
    ]
    assert (
        dict(
            _validate_payloads(spark, responses)
            .select("http_status", "status")
            .collect()
        )
        == expected
    )


def test_matches_values_to_dates_by_array_index(spark):
    responses = [
        make_response(
            1,
            *DAYS,
            body=make_response_body(
                DAYS, rain_sum=[None, 2.5, 9], weather_code=[61, None]
            ),
        ),
        make_response(
            2, *DAYS, body=make_response_body(DAYS[::-1], rain_sum=[0.1, 7, "surplus"])
        ),
        make_response(3, *DAYS, body=make_response_body(DAYS, rain_sum=[0.1, "wet"])),
    ]
    reports_df = extract_daily_reports(_validate_payloads(spark, responses))
    first_day, second_day = map(date.fromisoformat, DAYS)
    assert_same_rows(
        reports_df.select("payload_id", "weather_date", "rain_sum_mm", "weather_code"),
        [
            (1, first_day, None, 61),
            (1, second_day, 2.5, None),
            (2, second_day, 0.1, 1),
            (2, first_day, 7.0, 1),
        ],
    )


def test_derives_response_metadata_from_file_name_and_mtime(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    modified_at = datetime(2023, 7, 3, 6)
    files = {
        "backfill_2023-07-01_2023-07-02.json": VALID_BODY.replace(" ", "\n").encode(),
        "daily_2023-07-02_2023-07-02_retry.json": VALID_BODY.encode("utf-16"),
        "notes.txt": b"not an answer",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    validated_df = judge_answers(read_response_files(spark, str(tmp_path)))
    assert_same_rows(
        validated_df.selectExpr(
            "job", "day(start_date)", "day(end_date)", "fetched_at", "status"
        ),
        [
            ("backfill", 1, 2, modified_at, "ok"),
            ("daily", 2, 2, modified_at, "bad_json"),
        ],
    )

    (tmp_path / "yesterday.json").write_text(VALID_BODY)
    with pytest.raises(PySparkException, match="yesterday.json"):
        read_response_files(spark, str(tmp_path)).filter("job = 'daily'").collect()
