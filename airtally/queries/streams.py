"""Queries that run each streaming job until its input is drained and return its output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from airtally import catalog
from airtally.jobs import batch, serving
from airtally.plans.trips import to_trips
from airtally.queries import sql
from airtally.queries.dataset import Dataset, Workspace
from airtally.sources.flight_table import read_flight_table
from airtally.sources.lines import stream_lines
from airtally.sources.tables import TableStore
from airtally.streaming import changes, delays, ingest, monitoring, requests
from airtally.streaming.questions import run_questions


def _run_streaming_job(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    workspace = Workspace(spark)
    run_questions(
        [name], Dataset(spark, data_dir).messages(), workspace.store, workspace.options
    )
    return workspace.store


def _compute_table(
    spark: SparkSession, data_dir: str, question: catalog.AggregateQuestion
) -> DataFrame:
    return _run_streaming_job(spark, data_dir, question.name).read(question.table)


def _running_mean_sql(keys: str) -> str:
    means = sql.mean_delay_by(sql.MESSAGES, keys, "arr_delay")
    return f"SELECT {keys}, mean_delay AS arrival_delay FROM {means}"


def _packed_ranking_sql(keys: str, member: str, delay: str, output_col: str) -> str:
    return f"""
SELECT {keys}, string_agg({member} || printf('=%.2f', mean_delay), ' ' ORDER BY rank) AS {output_col}
FROM {sql.top_ten(sql.MESSAGES, keys, member, delay)} GROUP BY {keys}
"""


def stream_airport_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of departures plus arrivals per airport."""
    return _compute_table(spark, data_dir, catalog.TOP_AIRPORTS)


AIRPORT_POPULARITY_SQL = f"SELECT * FROM {sql.airport_popularity(sql.filter_lines_with_dest_field(sql.MESSAGES))}"


def stream_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean arrival delay per carrier."""
    return _compute_table(spark, data_dir, catalog.TOP_CARRIERS)


CARRIER_DELAY_SQL = _running_mean_sql("carrier")


def stream_weekday_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean arrival delay per weekday."""
    return _compute_table(spark, data_dir, catalog.WEEKDAY_DELAY)


WEEKDAY_DELAY_SQL = _running_mean_sql("weekday")


def stream_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean arrival delay per route."""
    return _compute_table(spark, data_dir, catalog.ROUTE_DELAY)


ROUTE_DELAY_SQL = _running_mean_sql("origin, dest")


def stream_top_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's top ten carriers by running mean departure delay, as one string."""
    return _compute_table(spark, data_dir, catalog.CARRIERS_BY_ORIGIN)


CARRIERS_BY_ORIGIN_SQL = _packed_ranking_sql(
    "origin", "carrier", "dep_delay", "carriers"
)


def stream_top_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's top ten destinations by running mean departure delay, as one string."""
    return _compute_table(spark, data_dir, catalog.DESTINATIONS_BY_ORIGIN)


DESTINATIONS_BY_ORIGIN_SQL = _packed_ranking_sql(
    "origin", "dest", "dep_delay", "destinations"
)


def stream_top_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's top ten carriers by running mean arrival delay, as one string."""
    return _compute_table(spark, data_dir, catalog.CARRIERS_BY_ROUTE)


CARRIERS_BY_ROUTE_SQL = _packed_ranking_sql(
    "origin, dest", "carrier", "arr_delay", "carriers"
)


def stream_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's 2008 flights and departure delays into the trips table and return it."""
    return _run_streaming_job(spark, data_dir, "trips").read(catalog.TRIPS)


TRIPS_TABLE_SQL = (
    f"SELECT * FROM {sql.trips_table(sql.MESSAGES, sql.DEPARTURE_MINUTES)}"
)


def plan_trips_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select both legs for each request by departure delay, using the stream-loaded trips table."""
    trip_requests = Dataset(spark, data_dir).read("trip_requests")
    return serving.plan_trips(
        _run_streaming_job(spark, data_dir, "trips"), trip_requests
    )


TRIP_PLANS_SQL = (
    f"SELECT * FROM {sql.trip_plans(sql.trips(sql.MESSAGES, sql.DEPARTURE_MINUTES))}"
)


def stream_all_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight serving tables from the topic in one job and return their control totals."""
    return serving.compute_control_totals(_run_streaming_job(spark, data_dir, "all"))


TABLE_TOTALS_SQL = sql.table_totals(
    sql.MESSAGES, "printf('%.2f', mean_delay)::DOUBLE", sql.DEPARTURE_MINUTES
)


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned files into the flight table; return monthly counts and mean arrival delay."""
    workspace = Workspace(spark)
    lines = stream_lines(spark, Dataset(spark, data_dir).path("flight_lines"))
    workspace.drain(
        ingest.start_flight_ingest(lines, workspace.output, workspace.options)
    )
    by_month = read_flight_table(spark, workspace.output).groupBy(
        "flight_year", "flight_month"
    )
    return by_month.agg(
        count("*").alias("line_count"),
        count("arr_delay").alias("delay_count"),
        avg("arr_delay").alias("mean_delay"),
    )


MONTHLY_LINES_SQL = f"""
SELECT flight_year, flight_month, count(*) AS line_count, count(arr_delay) AS delay_count,
       avg(arr_delay) AS mean_delay
FROM {sql.LINES} GROUP BY ALL
"""


def stream_archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines from the latest valid delivery of each CSV file."""
    source = Dataset(spark, data_dir).path("flight_archives")
    workspace = Workspace(spark)
    workspace.drain(
        ingest.start_archive_ingest(source, workspace.store, workspace.options)
    )
    return ingest.read_delivered_lines(workspace.store)


def stream_backfilled_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill route delays from the unpublished files, then update them from the topic."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    history = data.history_lines()
    workspace.drain(
        delays.start_backfilled_routes(
            history, data.messages(), workspace.store, workspace.options
        )
    )
    return workspace.store.read(delays.BACKFILLED_ROUTES)


_HISTORY_AND_TOPIC = sql.parse_lines(f"""(
    SELECT line FROM flight_lines WHERE NOT {sql.IS_PUBLISHED}
    UNION ALL SELECT line FROM flight_messages)""")

BACKFILLED_ROUTES_SQL = f"""
SELECT origin, dest, delay_count, mean_delay AS arrival_delay
FROM {sql.mean_delay_by(_HISTORY_AND_TOPIC, "origin, dest", "arr_delay")}
"""


def stream_deduplicated_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running carrier delays after deduplicating messages by line."""
    messages = Dataset(spark, data_dir).messages()
    workspace = Workspace(spark)
    workspace.drain(
        delays.start_deduplicated_carriers(messages, workspace.store, workspace.options)
    )
    carriers = workspace.store.read(delays.DEDUPLICATED_CARRIERS)
    return carriers.select("carrier", "delay_count", "arrival_delay")


DEDUPLICATED_CARRIERS_SQL = f"""
SELECT carrier, delay_count, mean_delay AS arrival_delay
FROM {sql.mean_delay_by(sql.parse_lines("(SELECT DISTINCT line FROM flight_messages)"), "carrier", "arr_delay")}
"""


def stream_daily_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure counts and delays by airport and flight date."""
    messages = Dataset(spark, data_dir).messages()
    workspace = Workspace(spark)
    workspace.drain(
        delays.start_daily_airports(messages, workspace.store, workspace.options)
    )
    return workspace.store.read(delays.DAILY_AIRPORTS)


DAILY_AIRPORTS_SQL = f"""
SELECT origin, flight_date, count(*) AS departures, avg(dep_delay) AS mean_delay,
       max(dep_delay) AS max_delay
FROM {sql.drop_null_rows(sql.MESSAGES, "origin, flight_date")} GROUP BY ALL
"""


def stream_approx_carrier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the running median and tail quantiles of arrival delay per carrier."""
    messages = Dataset(spark, data_dir).messages()
    workspace = Workspace(spark)
    workspace.drain(
        delays.start_carrier_quantiles(messages, workspace.store, workspace.options)
    )
    return workspace.store.read(delays.CARRIER_QUANTILES)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose arrival delay exceeds the route's historical outlier threshold."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    history = data.flights()
    messages = data.messages()
    workspace.drain(
        delays.start_alerts(
            history, messages, workspace.store, workspace.output, workspace.options
        )
    )
    return workspace.read_output(delays.ALERTS_TABLE, delays.ALERT_SCHEMA)


DELAY_ALERTS_SQL = f"""
WITH thresholds AS (
    SELECT origin, dest, avg(arr_delay) + 3 * stddev_pop(arr_delay) AS threshold
    FROM {sql.drop_null_rows(sql.FLIGHTS, "arr_delay")} GROUP BY ALL HAVING count(*) >= 100)
SELECT partition_id, message_offset, origin, dest, arr_delay, threshold
FROM {sql.MESSAGES} JOIN thresholds USING (origin, dest) WHERE arr_delay > threshold
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, malformed messages and bytes per topic partition and five-second window."""
    messages = Dataset(spark, data_dir).messages()
    workspace = Workspace(spark)
    workspace.drain(
        monitoring.start_feed_health(messages, workspace.store, workspace.options)
    )
    return workspace.store.read(monitoring.FEED_HEALTH)


FEED_HEALTH_SQL = """
SELECT partition_id, time_bucket(INTERVAL 5 SECONDS, sent_at) AS window_start, count(*) AS messages,
       count(*) FILTER (line IS NULL OR len(string_split(line, ' ')) < 10) AS short_messages,
       coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes
FROM flight_messages GROUP BY ALL
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the messages in each topic partition."""
    messages = Dataset(spark, data_dir).messages()
    workspace = Workspace(spark)
    workspace.drain(
        monitoring.start_feed_activity(messages, workspace.store, workspace.options)
    )
    return monitoring.compute_feed_sessions(workspace.store)


FEED_SESSIONS_SQL = """
WITH pauses AS (
    SELECT partition_id, sent_at, epoch_us(sent_at) - epoch_us(
               lag(sent_at) OVER (PARTITION BY partition_id ORDER BY sent_at)) AS pause
    FROM flight_messages)
SELECT partition_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS messages
FROM (SELECT *, count(*) FILTER (pause > 60000000)
                OVER (PARTITION BY partition_id ORDER BY sent_at) AS burst
      FROM pauses)
GROUP BY partition_id, burst
"""


def stream_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which legs were found and their total delay for each streamed request."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    batch.load_trips(to_trips(data.flights()), workspace.store)
    request_stream = data.stream("trip_requests")
    workspace.drain(
        requests.start_trip_answers(
            request_stream, workspace.store, workspace.output, workspace.options
        )
    )
    return workspace.read_output(requests.ANSWERS_TABLE, requests.ANSWER_SCHEMA)


TRIP_ANSWERS_SQL = f"""
SELECT request_id,
       CASE WHEN first_time IS NULL THEN if(second_time IS NULL, 'none', 'second')
            ELSE if(second_time IS NULL, 'first', 'both') END AS legs_found,
       first_delay::BIGINT + second_delay AS total_delay
FROM {sql.trip_plans(sql.trips(sql.FLIGHTS))}
"""


def stream_ranking_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carriers that entered or left an airport's top ten after each topic file."""
    messages = Dataset(spark, data_dir).numbered_messages()
    workspace = Workspace(spark)
    query = changes.start_ranking_changes(
        messages, workspace.store, workspace.options, batch_by="file_no"
    )
    workspace.drain(query)
    return workspace.store.read(changes.RANKING_CHANGES)
