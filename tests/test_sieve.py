"""Tests that Bloom filters reduce shuffled rows and never change results, even when saturated."""

import pytest

from fareweather.operators.joins import BROADCAST_BYTES_SETTING, equi_join, lookup_join
from fareweather.plans.staging import stage_stored_trips, stage_trips
from fareweather.sources.raw import RawTables
from tests.compare import assert_same_rows
from tests.work import measured_work


@pytest.mark.parametrize("limit", [-1, 64, 1 << 20])
def test_deduplicating_only_duplicate_keys_matches_full_staging(
    spark, configure, odd_dir, limit
):
    configure(BROADCAST_BYTES_SETTING, limit)
    trips_df = RawTables(spark, odd_dir).read("bronze_trips")
    assert_same_rows(stage_stored_trips(trips_df), stage_trips(trips_df))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    "kind, nulls_match", [("long", False), ("long", True), ("int", True)]
)
def test_prefiltered_join_matches_equi_join(spark, configure, how, kind, nulls_match):
    configure(BROADCAST_BYTES_SETTING, 256)
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 7) AS key")
    lookup_df = spark.range(90).selectExpr(f"cast(nullif(id % 60, 3) AS {kind}) AS key")
    join_args = df, lookup_df, ["key"], how, nulls_match
    assert_same_rows(lookup_join(*join_args), equi_join(*join_args))


def test_prefilter_reduces_shuffle_when_lookup_exceeds_broadcast_limit(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 8192)
    df, lookup_df = (
        spark.range(n).selectExpr("sha1(string(id)) AS key") for n in (20_000, 400)
    )
    with measured_work(spark) as metrics:
        assert lookup_join(df, lookup_df, ["key"], "left_semi").count() == 400
    assert metrics["shuffled"] < 3000
