"""Test the generic DataFrame operators against plain Python, using synthetic skewed data."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import accumulate, groupby, zip_longest

import pytest
from pyspark.sql.functions import col, spark_partition_id

from fareweather.operators import joins
from fareweather.operators.latest import get_superseded_rows, latest_per_key
from fareweather.operators.merge import diff_rows, upsert
from fareweather.operators.ordered import add_running_totals, collapse_runs
from fareweather.operators.quantiles import medians, nearest_rank, values_at_ranks
from fareweather.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from fareweather.sources.literals import literal_table
from tests.compare import assert_same_rows, get_physical_plan
from tests.work import measured_work

_rng = random.Random(0)
ROWS = [
    (_rng.choice(["hot", None, f"k{_rng.randrange(40)}"]), _rng.randrange(12))
    for _ in range(400)
]
LOW_VALUE_KEYS = [key for key, value in ROWS if value < 6]


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def rows(spark):
    return literal_table(spark, ROWS, "key string, value bigint")


def _group_values_by_key() -> dict:
    values_by_key = defaultdict(list)
    for key, value in ROWS:
        values_by_key[key].append(value)
    return {key: sorted(values) for key, values in values_by_key.items()}


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(spark, any_size, rows, how, nulls_match):
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "c"),
        ("k1", "d"),
        ("absent", "e"),
    ]
    expected = []
    for key, value in ROWS:
        matches = [
            label
            for lookup_key, label in lookup_rows
            if lookup_key == key and (key or nulls_match)
        ]
        expected += {
            "inner": [(key, value, label) for label in matches],
            "left": [(key, value, label) for label in matches or [None]],
            "left_semi": [(key, value)] if matches else [],
            "left_anti": [] if matches else [(key, value)],
        }[how]
    lookup_df = literal_table(spark, lookup_rows, "key string, label string")
    assert_same_rows(
        joins.lookup_join(rows, lookup_df, ["key"], how, nulls_match), expected
    )


@pytest.mark.parametrize(("text_bytes", "is_broadcast"), [(10, True), (2_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, configure, rows, text_bytes, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(joins.BROADCAST_BYTES_SETTING, 1_000)
    lookup_df = literal_table(
        spark, [("hot", "x" * text_bytes)], "key string, label string"
    )
    plan = get_physical_plan(joins.lookup_join(rows, lookup_df, ["key"], "left"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_skew_join_distributes_hot_key_across_partitions(spark, configure, as_if_huge):
    configure(HOT_KEY_ROWS_SETTING, 1_000)
    configure("spark.sql.shuffle.partitions", 8)
    skewed_df = spark.range(40_000, numPartitions=32).selectExpr(
        "if(id % 4 = 0, id, 0) AS id"
    )
    joined_df = joins.skew_join(skewed_df, spark.range(40_000), ["id"], "inner")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 12_000


@pytest.mark.parametrize(
    "held", [[], ["hot", "hot", None], LOW_VALUE_KEYS, LOW_VALUE_KEYS * 20]
)
def test_anti_join_wide_rows_matches_left_anti_join(spark, any_size, held):
    dated_rows = [(key, date(2023, 7, 1 + value)) for key, value in ROWS]
    source_rows = [*dated_rows, ("undated", None), ("k1", None)]
    source_df = literal_table(spark, source_rows, "key string, at date")
    existing_keys_df = literal_table(spark, zip(held), "key string")
    unmatched_df = joins.anti_join_wide_rows(
        source_df, existing_keys_df, "key", arrival="at"
    )
    assert_same_rows(
        unmatched_df,
        [row for row in source_rows if row[0] is None or row[0] not in held],
    )


def test_anti_join_shuffles_only_days_with_unmatched_keys(spark, as_if_huge, configure):
    configure(HOT_KEY_ROWS_SETTING, 10**6)
    arrival_expr = "date_add(DATE '2023-06-01', int(id / 100)) AS at"
    df = spark.range(10_000).selectExpr("string(id) AS key", arrival_expr)
    unmatched_df = joins.anti_join_wide_rows(
        df, df.filter("key NOT IN ('0', '9999')"), "key", "at"
    )
    with measured_work(spark) as metrics:
        assert sorted(row.key for row in unmatched_df.collect()) == ["0", "9999"]
    assert metrics["shuffled"] < 250


def test_salting_handles_thousands_of_hot_keys(spark, as_if_huge):
    df = spark.range(40_000, numPartitions=8).selectExpr("id % 5000 AS key")
    salted_df = find_hot_keys(df, ["key"]).salted(df)
    assert salted_df.filter("_salt > 0").distinct().count() == 40_000
    assert joins.skew_join(df, df.distinct(), ["key"], "inner").count() == 40_000


def test_latest_and_superseded_rows_account_for_all_input_rows(any_size, rows):
    values_by_key = _group_values_by_key()
    latest_rows = [(key, values[-1]) for key, values in values_by_key.items()]
    assert_same_rows(latest_per_key(rows, ["key"], ["value"]), latest_rows)
    assert_same_rows(
        get_superseded_rows(rows, ["key"], ["value"], latest_too_if=col("value") > 8),
        [
            (key, value, False)
            for key, values in values_by_key.items()
            for value in values[:-1]
        ]
        + [(key, value, True) for key, value in latest_rows if value > 8],
    )


def test_upsert_replaces_whole_rows_and_deletes_nothing(spark):
    schema = "key int, value string"
    target_df = literal_table(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], schema)
    updates_df = literal_table(spark, [(1, "new"), (2, None), (4, "e")], schema)
    merged_df = upsert(target_df, updates_df, "key")
    assert_same_rows(merged_df, [(1, "new"), (1, "new"), (2, None), (3, "d"), (4, "e")])
    assert_same_rows(upsert(merged_df, updates_df, "key"), merged_df)


def test_diff_rows_counts_duplicates_and_is_null_and_nan_safe(spark):
    left_df = literal_table(spark, zip([None, math.nan, 1.0, 1.0, 2.0]), "value double")
    right_df = literal_table(spark, zip([None, math.nan, 1.0, 3.0]), "value double")
    assert_same_rows(diff_rows(left_df, right_df), zip([1.0, 2.0, 3.0]))


def test_running_totals_accumulate_across_partitions(spark, any_size):
    amounts = [value - 3 for _, value in ROWS]
    df = literal_table(spark, list(enumerate(amounts))[::-1], "at int, amount bigint")
    assert_same_rows(
        add_running_totals(df, "at", {"total": "amount"}).select("at", "total"),
        enumerate(accumulate(amounts)),
    )


@pytest.mark.parametrize("change_rate", [0.02, 0.6])
def test_collapse_runs_merges_runs_across_partitions(
    spark, as_if_huge, configure, change_rate
):
    configure("spark.sql.shuffle.partitions", 12)
    rng = random.Random(1)
    rows, expected = [], []
    for key, size in {"a": 1, "hot": 300, "z": 20}.items():
        values = [None]
        while len(values) < size:
            values.append(
                rng.choice([None, 1, 2]) if rng.random() < change_rate else values[-1]
            )
        rows += [(key, step, value) for step, value in enumerate(values)]
        runs = [list(run) for _, run in groupby(range(size), values.__getitem__)]
        for run_number, (run, next_run) in enumerate(
            zip_longest(runs, runs[1:]), start=1
        ):
            next_run_start = next_run and next_run[0]
            expected.append(
                (key, run[0], values[run[0]], run_number, len(run), next_run_start)
            )

    df = literal_table(spark, rows, "key string, step int, reading int")
    actual_df = collapse_runs(df, "key", ["step"], ["reading"])
    assert_same_rows(actual_df.withColumn("next_run", col("next_run.step")), expected)


@pytest.mark.parametrize(("step", "offset"), [(1, -5), (7, 1_000), (1, 10**12)])
def test_order_statistics_match_sorted_values(any_size, rows, step, offset):
    rows = rows.withColumn("value", rows.value * step + offset)
    percentiles = (1, 25, 50, 99, 100)
    values_by_key = {
        key: [x * step + offset for x in values]
        for key, values in _group_values_by_key().items()
    }
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}
    assert_same_rows(
        values_at_ranks(rows, ["key"], "value", ranks),
        [
            (
                key,
                len(values),
                *(values[math.ceil(len(values) * p / 100) - 1] for p in percentiles),
            )
            for key, values in values_by_key.items()
        ],
    )
    assert_same_rows(
        medians(rows, ["key"], "value"),
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in values_by_key.items()
        ],
    )
