"""Test queries end to end against their reference SQL and on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airtally.queries import (
    airports,
    get_all_queries,
    batch,
    carriers,
    ingest,
    network,
    quality,
    routes,
    serving,
    streams,
    trips,
)
from tests.support import assert_same_rows, run_duckdb_sql

REFERENCE_SQL = {
    ingest.parse_flight_lines: ingest.PARSED_LINES_SQL,
    ingest.export_flight_lines: ingest.EXPORTED_FLIGHTS_SQL,
    ingest.publish_flight_lines: ingest.PUBLISHED_LINES_SQL,
    ingest.load_serving_tables: ingest.LOADED_ROWS_SQL,
    ingest.unpack_rankings: ingest.RANKING_ITEMS_SQL,
    batch.batch_top_airports: batch.TOP_AIRPORTS_SQL,
    batch.batch_top_carriers: batch.TOP_CARRIERS_SQL,
    batch.batch_weekday_delay: batch.WEEKDAY_DELAY_SQL,
    batch.batch_top_carriers_by_origin: batch.CARRIERS_BY_ORIGIN_SQL,
    batch.batch_top_destinations_by_origin: batch.DESTINATIONS_BY_ORIGIN_SQL,
    batch.batch_top_carriers_by_route: batch.CARRIERS_BY_ROUTE_SQL,
    batch.batch_route_delay: batch.ROUTE_DELAY_SQL,
    batch.route_delay_result_file: batch.ROUTE_DELAY_ENTRIES_SQL,
    batch.batch_trips_load: batch.TRIPS_TABLE_SQL,
    batch.batch_departure_slot_delay: batch.DEPARTURE_SLOT_DELAY_SQL,
    batch.batch_all_questions: batch.TABLE_TOTALS_SQL,
    batch.merge_delay_partials: batch.MERGED_PARTIALS_SQL,
    batch.upsert_trips: batch.TRIP_CHANGES_SQL,
    serving.serve_overall_reports: serving.OVERALL_REPORTS_SQL,
    serving.lookup_origin_carriers: serving.ORIGIN_CARRIERS_SQL,
    serving.lookup_origin_destinations: serving.ORIGIN_DESTINATIONS_SQL,
    serving.lookup_route_carriers: serving.ROUTE_CARRIERS_SQL,
    serving.lookup_route_delay: serving.ROUTE_DELAY_SQL,
    trips.plan_trips: trips.TRIP_PLANS_SQL,
    trips.best_legs: trips.BEST_LEGS_SQL,
    trips.all_itineraries: trips.ITINERARIES_SQL,
    trips.best_stopovers: trips.BEST_STOPOVERS_SQL,
    trips.flexible_date_trips: trips.BEST_START_DATES_SQL,
    trips.next_available_leg: trips.NEXT_LEGS_SQL,
    trips.multi_leg_trip_plans: trips.LEAST_DELAY_JOURNEYS_SQL,
    trips.earliest_arrival: trips.EARLIEST_ARRIVALS_SQL,
    streams.stream_airport_popularity: streams.AIRPORT_POPULARITY_SQL,
    streams.stream_carrier_delay: streams.CARRIER_DELAY_SQL,
    streams.stream_weekday_delay: streams.WEEKDAY_DELAY_SQL,
    streams.stream_route_delay: streams.ROUTE_DELAY_SQL,
    streams.stream_top_carriers_by_origin: streams.CARRIERS_BY_ORIGIN_SQL,
    streams.stream_top_destinations_by_origin: streams.DESTINATIONS_BY_ORIGIN_SQL,
    streams.stream_top_carriers_by_route: streams.CARRIERS_BY_ROUTE_SQL,
    streams.stream_trips_load: streams.TRIPS_TABLE_SQL,
    streams.plan_trips_from_stream: streams.TRIP_PLANS_SQL,
    streams.stream_all_questions: streams.TABLE_TOTALS_SQL,
    streams.stream_flight_files: streams.MONTHLY_LINES_SQL,
    streams.stream_backfilled_route_delay: streams.BACKFILLED_ROUTES_SQL,
    streams.stream_deduplicated_carrier_delay: streams.DEDUPLICATED_CARRIERS_SQL,
    streams.stream_daily_airport_delay: streams.DAILY_AIRPORTS_SQL,
    streams.stream_delay_alerts: streams.DELAY_ALERTS_SQL,
    streams.stream_feed_health: streams.FEED_HEALTH_SQL,
    streams.stream_feed_sessions: streams.FEED_SESSIONS_SQL,
    streams.stream_trip_requests: streams.TRIP_ANSWERS_SQL,
    quality.quarantine_bad_lines: quality.INVALID_LINES_SQL,
    quality.usable_lines_by_question: quality.USABLE_LINES_SQL,
    quality.topic_delivery_audit: quality.DELIVERY_MISMATCHES_SQL,
    quality.batch_stream_reconciliation: quality.RECONCILED_ROUTES_SQL,
    carriers.yearly_ranking_changes: carriers.RANKING_CHANGES_SQL,
    carriers.carrier_delay_rollup: carriers.DELAY_ROLLUP_SQL,
    carriers.carrier_monthly_trend: carriers.MONTHLY_TREND_SQL,
    carriers.carrier_head_to_head: carriers.HEAD_TO_HEAD_SQL,
    carriers.arrival_delay_regression: carriers.DELAY_CARRYOVER_SQL,
    carriers.carrier_completion: carriers.COMPLETION_SQL,
    airports.origin_carrier_delay: airports.ORIGIN_CARRIER_DELAY_SQL,
    airports.airport_scorecard: airports.SCORECARD_SQL,
    airports.best_departure_hours: airports.RANKED_HOURS_SQL,
    airports.airport_delay_percentiles: airports.DELAY_PERCENTILES_SQL,
    airports.airport_disruption_spells: airports.DISRUPTION_SPELLS_SQL,
    airports.departure_congestion: airports.CONGESTION_SQL,
    routes.route_departure_delay: routes.DEPARTURE_DELAY_SQL,
    routes.route_carrier_delay: routes.CARRIER_DELAY_SQL,
    routes.route_delay_min_count: routes.FREQUENT_ROUTE_DELAY_SQL,
    routes.rolling_route_delay: routes.ROLLING_DELAY_SQL,
    routes.route_delay_outliers: routes.DELAY_OUTLIERS_SQL,
    routes.unserved_route_demand: routes.UNSERVED_DEMAND_SQL,
    network.fewest_legs: network.FEWEST_LEGS_SQL,
    network.carrier_network_components: network.CARRIER_COMPONENTS_SQL,
}

# Expected row counts for queries that return zero-valued rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_statistics": 1,
    "batch_all_questions": 8,
    "stream_all_questions": 8,
}


@pytest.fixture(scope="module")
def folders(odd_dir, sample_dir, empty_dir) -> dict[str, str]:
    return {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected tests' queries concurrently, since one small query leaves most cores idle."""

    def run_query(query, dataset_name: str) -> tuple[list[str], list[tuple]]:
        result_df = query(spark, folders[dataset_name])
        return result_df.columns, result_df.collect()

    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_query_matches_reference_sql(runs, folders, query, tables):
    expected_columns, expected_rows = run_duckdb_sql(
        folders[tables], REFERENCE_SQL[query]
    )

    columns, rows = runs[query, tables].result()

    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert expected_rows or tables == "sample"


@pytest.mark.parametrize("query", get_all_queries().values())
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_input(runs, query, tables):
    _, rows = runs[query, tables].result()

    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
    assert all(
        value == 0 for row in rows for value in row if not isinstance(value, str)
    )
