"""Parse and validate weather archive responses: JSON whose ``daily`` field holds parallel arrays.

Spark's JSON parser is permissive: it ignores trailing text and turns mistyped fields into nulls.
Either could let a malformed response overwrite valid data, so each body is validated as a whole.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    to_date,
    when,
    xxhash64,
)

# Maps each daily array in the archive response to its target column.
MEASURE_COLUMNS = {
    "temperature_2m_max": "temperature_2m_max_c",
    "temperature_2m_min": "temperature_2m_min_c",
    "temperature_2m_mean": "temperature_2m_mean_c",
    "precipitation_sum": "precipitation_sum_mm",
    "rain_sum": "rain_sum_mm",
    "snowfall_sum": "snowfall_sum_cm",
    "wind_speed_10m_max": "wind_speed_10m_max_kmh",
    "wind_gusts_10m_max": "wind_gusts_10m_max_kmh",
    "weather_code": "weather_code",
    "shortwave_radiation_sum": "shortwave_radiation_sum_mj",
}

_ARRAY_TYPES = {
    "time": "array<string>",
    **dict.fromkeys(MEASURE_COLUMNS, "array<double>"),
    "weather_code": "array<bigint>",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


# Match up to and including the next JSON string that is a value rather than a key.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}'
)


def _parse_json_body(
    field_types: dict[str, str], body: Column | str = "body"
) -> Column:
    """Wrap the body and its checksum in a two-element JSON array and parse it.

    The checksum parses as the second element only if the body is exactly one JSON value.
    """
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    daily_ddl = f"daily: struct<{fields_ddl}>, " if fields_ddl else ""
    schema = f"parts array<struct<{daily_ddl}checksum: bigint>>, misfit string"
    checksum = xxhash64("body").cast("string")
    wrapped = concat(
        lit('{"parts":['), body, lit(',{"checksum":'), checksum, lit("}]}")
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_object(parsed: str) -> str:
    return f"""coalesce(array_size({parsed}.parts) = 2 AND get({parsed}.parts, 0) IS NOT NULL
        AND get({parsed}.parts, 1).checksum = xxhash64(body), false)"""


def _parse_typed() -> Column:
    """Extract the daily arrays from a body that matches the schema (the common case)."""
    array_exprs = ", ".join(
        f"get(typed.parts, 0).daily.{name} AS {name}" for name in _ARRAY_TYPES
    )
    return expr(
        f"struct({_is_single_json_object('typed')} AS is_object, false AS mistyped, {array_exprs})"
    )


def _parse_untyped() -> Column:
    """Extract the daily arrays from a body that violates the schema, flagging mistyped values.

    Elements are read as raw JSON text so that one bad element cannot affect the others. Measures
    come from a copy with string values masked as ``true``, which prevents coercing "1" to 1.
    """

    def extract_array(parsed: str, name: str) -> str:
        text = f"get({parsed}.parts, 0).daily.{name}"
        is_array = f"startswith(get(wordless.parts, 0).daily.{name}, '[')"
        return f"if({is_array}, from_json({text}, 'array<string>'), NULL)"

    def is_mistyped(name: str) -> str:
        values = f"slice({extract_array('wordless', name)}, 1, array_size({dates}))"
        numbers = f"try_cast({values} AS {_ARRAY_TYPES[name]})"
        return f"array_size(array_compact({numbers})) < array_size(array_compact({values}))"

    dates = extract_array("untyped", "time")
    any_mistyped = " OR ".join(map(is_mistyped, MEASURE_COLUMNS))
    array_exprs = ", ".join(
        f"try_cast({extract_array('wordless', name)} AS {_ARRAY_TYPES[name]}) AS {name}"
        for name in MEASURE_COLUMNS
    )
    # The parser recovers from syntax errors in fields it converts, but not in fields it skips.
    flag_exprs = (
        f"{_is_single_json_object('skimmed')} AS is_object, {any_mistyped} AS mistyped"
    )
    return expr(f"struct({flag_exprs}, {dates} AS time, {array_exprs})")


def _is_iso_date(text: Column) -> Column:
    return text.try_cast("date").isNotNull() & text.rlike(
        r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
    )


def _response_status() -> Column:
    dates = col("daily.time")
    day_count = array_size(dates)
    short_array_checks = (
        coalesce(array_size(f"daily.{name}"), lit(0)) < day_count
        for name in MEASURE_COLUMNS
    )
    measures = concat(
        *(F.slice(f"daily.{name}", 1, day_count) for name in MEASURE_COLUMNS)
    )
    has_overflow = arrays_overlap(measures, lit([-math.inf, math.inf]))
    return (
        when(isnull("http_status") | (col("http_status") >= 400), "http_error")
        .when(~col("daily.is_object"), "bad_json")
        .when(dates.isNull() | (day_count == 0), "empty")
        .when(reduce(operator.or_, short_array_checks), "short_array")
        .when(
            col("daily.mistyped") | has_overflow | ~forall(dates, _is_iso_date),
            "bad_value",
        )
        .when(array_size(array_distinct(dates)) < day_count, "repeated_date")
        .otherwise("ok")
    )


def _block_predicate_pushdown(column: Column) -> Column:
    """Prevent downstream filters from being pushed below ``column`` and each re-evaluating it."""
    return explode(array(column))


def judge_answers(payloads: DataFrame) -> DataFrame:
    """Validate responses, adding the parsed arrays (``daily``) and the first matching ``status``.

    * ``http_error``: the request timed out or returned an error status.
    * ``bad_json``: the body is not a single complete JSON object.
    * ``empty``: the response contains no dates.
    * ``short_array``: a measure is missing or has fewer values than there are dates.
    * ``bad_value``: a date is not a valid ISO date, or a value is neither null nor a finite number.
    * ``repeated_date``: the response contains duplicate dates.
    * ``ok``: the response is valid. Unknown fields and extra values are ignored.
    """
    is_corrupt = isnotnull("typed.misfit")
    string_types = dict.fromkeys(_ARRAY_TYPES, "string")
    masked_body = regexp_replace("body", _NEXT_STRING_VALUE_PATTERN, "$1true")
    fallback_columns = {
        "skimmed": when(is_corrupt, _parse_json_body({})),
        "untyped": when(is_corrupt, _parse_json_body({"time": "string"})),
        "wordless": when(is_corrupt, _parse_json_body(string_types, masked_body)),
    }
    return (
        payloads.withColumn(
            "typed", _block_predicate_pushdown(_parse_json_body(_ARRAY_TYPES))
        )
        .withColumns(fallback_columns)
        .withColumn(
            "daily", when(is_corrupt, _parse_untyped()).otherwise(_parse_typed())
        )
        .withColumn("status", _block_predicate_pushdown(_response_status()))
        .drop("typed", *fallback_columns)
    )


def is_usable() -> Column:
    """Check whether a response passed validation. Only these may be loaded to the weather table."""
    return col("status") == "ok"


def usable_day_count() -> Column:
    """Return the number of days in a response, or 0 if it failed validation."""
    return when(is_usable(), array_size("daily.time")).otherwise(0).cast("long")


def explode_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return one typed row per valid response and day, plus a null-date row per invalid response.

    Only invalid responses retain their ``body``, which is needed for quarantine.
    """
    dates = posexplode_outer(when(is_usable(), col("daily.time"))).alias(
        "position", "day"
    )
    measure_exprs = {
        column: expr(f"daily.{name}[position]")
        for name, column in MEASURE_COLUMNS.items()
    }
    return (
        parsed_responses.withColumn("body", when(~is_usable(), col("body")))
        .select("*", dates)
        .withColumns({"weather_date": to_date("day"), **measure_exprs})
        .drop("daily", "position", "day")
    )


def extract_daily_reports(parsed_responses: DataFrame) -> DataFrame:
    """Return one typed row per valid response and day, dropping invalid responses entirely."""
    return explode_responses(parsed_responses.filter(is_usable()))
