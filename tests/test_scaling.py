"""Tests for the physical plan properties that scalability depends on."""

import datetime
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, spark_partition_id, when, xxhash64

from airtally import catalog
from airtally.jobs import batch, serving
from airtally.operators import joins
from airtally.plans.itineraries import Legs, build_itineraries
from airtally.plans.trips import to_trips
from airtally.queries import airports, carriers, quality, routes, trips
from airtally.queries.dataset import Dataset
from airtally.schema import TRIP_REQUEST_SCHEMA, to_ddl
from airtally.session import temporary_settings
from tests.support import (
    EDGE_CASE_LINES,
    get_executed_plan,
    create_flights_df,
    create_df,
    collect_sorted_rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def test_ranking_parses_once_and_applies_partial_aggregation_and_limit(
    spark, sample_dir
):
    question = catalog.CARRIERS_BY_ROUTE
    summary = catalog.summarize_lines(Dataset(spark, sample_dir).lines(), [question])

    plan = get_executed_plan(question.table_rows(summary, 10))

    assert plan.count("split(") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_mean_delay_query_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(routes.route_delay_min_count(spark, sample_dir))

    assert "ReadSchema: struct<origin:string,dest:string,arr_delay:double>" in plan


def test_best_legs_pushes_down_year_filter_and_avoids_sort(spark, sample_dir):
    with temporary_settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_executed_plan(trips.best_legs(spark, sample_dir))

    assert "EqualTo(flight_year,2008)" in plan
    assert "Sort" not in plan


@pytest.mark.parametrize(
    "query",
    [
        airports.airport_scorecard,
        airports.airport_delay_percentiles,
        airports.departure_congestion,
        carriers.carrier_delay_rollup,
        carriers.carrier_head_to_head,
        carriers.yearly_ranking_changes,
        quality.usable_lines_by_question,
    ],
)
def test_report_scans_once_and_runs_entirely_in_jvm(spark, sample_dir, query):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(query(spark, sample_dir))

    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_skewed_join_key_is_split_across_tasks(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    requests_df = spark.range(90_000, numPartitions=8).select(
        xxhash64("id").alias("id"), skewed_key
    )
    lookup_df = spark.range(10_000).groupBy((col("id") % 5000).alias("key")).count()
    skew_join_conf = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }

    with temporary_settings(spark, skew_join_conf):
        joined_df = joins.lookup_join(requests_df, lookup_df, ["key"], "left")
        totals_df = joined_df.agg(F.sum("count"), bit_xor("id"))
        assert "skew=true" in get_executed_plan(totals_df)
        assert collect_sorted_rows(totals_df)[0][0] == 2 * 90_000


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)

    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(100).withColumn("text", lit("x" * text_length))
        return get_executed_plan(
            spark.range(10).join(joins.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(1000)


def test_single_request_pushes_key_filter_down_to_trips_table(spark, store):
    for lines in (EDGE_CASE_LINES[:3], EDGE_CASE_LINES[3:]):
        batch.load_trips(to_trips(create_flights_df(spark, lines)), store)
    request_row = (1, "bos", "atl", "lax", datetime.date(2008, 1, 30))
    request_df = create_df(spark, [request_row], to_ddl(TRIP_REQUEST_SCHEMA))

    with temporary_settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_executed_plan(serving.plan_trips(store, request_df))

    assert plan.count("In(origin, [ATL,BOS])") == plan.count("FileScan") > 0


def load_year_of_trips(spark, store) -> None:
    lines = [
        f"2008 {m} {d} 1 AA BOS ATL 0700 1 {d} "
        for m in range(1, 13)
        for d in range(1, 32)
    ]
    batch.load_trips(to_trips(create_flights_df(spark, lines)), store)


def get_scanned_months(df) -> list[str]:
    return sorted(re.search(r"month=2008-(\d\d)", file)[1] for file in df.inputFiles())


@pytest.mark.parametrize("count", [1, 1000])
def test_trip_requests_prune_partitions_by_date_and_scan_once(spark, store, count):
    load_year_of_trips(spark, store)
    request_rows = [
        (n, "BOS", "ATL", f"Z{n}", datetime.date(2008, 3, 31)) for n in range(count)
    ]

    with temporary_settings(spark, UNTRUNCATED_PLAN_CONF):
        result_df = serving.plan_trips(
            store, create_df(spark, request_rows, to_ddl(TRIP_REQUEST_SCHEMA))
        )
        plan = get_executed_plan(result_df)

    assert get_scanned_months(result_df) == ["03", "04"]
    assert (
        plan.count("In(flight_date, [2008-03-31,2008-04-02])")
        == plan.count("FileScan")
        == 1
    )
    assert [row.first_delay for row in result_df.collect()] == [31] * count


def test_single_date_upsert_skips_other_month_partitions(spark, store):
    load_year_of_trips(spark, store)
    for file in Path(store.location).glob("trips/*/month=2008-0[2-9]-01/part-*"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"no Parquet")

    batch.load_trips(
        to_trips(create_flights_df(spark, ["2008 1 5 1 AA BOS ATL 0700 1 -4 "])), store
    )

    january = datetime.date(2008, 1, 5)
    december = datetime.date(2008, 12, 5)
    trips_df = store.read(catalog.TRIPS, [january, december])
    assert [row[-1] for row in collect_sorted_rows(trips_df)] == [-4, 5]
    assert get_scanned_months(trips_df) == ["01", "01", "12"]
    assert "Exchange" not in get_executed_plan(store.read(catalog.TRIPS, [december]))


def test_itineraries_for_one_hub_and_date_are_split_across_partitions(spark):
    lines = [f"2008 1 1 2 AA A{n} HUB 0700 1 1 " for n in range(40)]
    lines += [f"2008 1 3 4 AA HUB B{n} 1900 1 1 " for n in range(40)]

    result_df = build_itineraries(Legs.of(to_trips(create_flights_df(spark, lines))))

    rows_per_partition = Counter(
        row[0] for row in result_df.select(spark_partition_id(), "*").collect()
    )
    assert rows_per_partition.total() == 1600 and max(rows_per_partition.values()) < 800


def test_stopover_pairs_are_joined_and_aggregated_in_one_stage(spark, sample_dir):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(trips.best_stopovers(spark, sample_dir))

    # Extract the plan from the best-stopover aggregation down to the join of requests and first legs.
    subplan = re.search(r"min_by.*?Join \[[^]]*x#[^]]*]", plan, re.DOTALL)[0]
    assert "Exchange" not in subplan
    assert subplan.count("ShuffledHashJoin") == 2
