"""Data quality checks on the raw files, the cleaned lines and the topic."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs import ingest
from airtally.plans import quality
from airtally.queries import sql
from airtally.queries.dataset import Dataset, Workspace
from airtally.sources.deliveries import read_csv_files


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the cleaned lines that fail validation and return them with their errors."""
    source = Dataset(spark, data_dir).path("flight_lines")
    return ingest.quarantine_lines(spark, source, Workspace(spark).output)


INVALID_LINES_SQL = f"""
SELECT file_name, line_no, line,
       CASE WHEN len(fields) < 10 THEN 'short' ELSE concat_ws(',',
           CASE WHEN flight_date IS NULL THEN 'date' END,
           CASE WHEN weekday BETWEEN 1 AND 7 THEN NULL ELSE 'weekday' END,
           CASE WHEN '' IN (fields[5], fields[6], fields[7]) THEN 'code' END,
           CASE WHEN fields[8] = '' OR dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
                THEN NULL ELSE 'time' END,
           CASE WHEN fields[9] <> '' AND dep_delay IS NULL
                  OR fields[10] <> '' AND arr_delay IS NULL THEN 'delay' END) END AS faults
FROM {sql.LINES} WHERE faults <> ''
"""


def usable_lines_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable lines in each cleaned file for each catalog question."""
    return quality.count_usable_lines(Dataset(spark, data_dir).lines())


USABLE_LINES_SQL = f"""
SELECT file_name, count(*) AS line_count,
       count(carrier || arr_delay) AS carrier_lines,
       count(weekday + arr_delay) AS weekday_lines,
       count(origin || carrier || dep_delay) AS origin_carrier_lines,
       count(origin || dest || dep_delay) AS origin_dest_lines,
       count(origin || dest || carrier || arr_delay) AS route_carrier_lines,
       count(origin || dest || arr_delay) AS route_lines,
       count(origin || dest || dep_time || arr_delay)
           FILTER (year(flight_date) = 2008) AS trip_lines
FROM {sql.LINES} GROUP BY file_name
"""


def csv_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw CSV file for layout issues that would break positional column extraction."""
    return quality.audit_csv_layout(
        read_csv_files(spark, Dataset(spark, data_dir).path("csv_files"))
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic with the published files to find lost, duplicate or unexpected lines."""
    dataset = Dataset(spark, data_dir)
    return quality.audit_message_delivery(
        dataset.published_lines(), dataset.read("flight_messages")
    )


DELIVERY_MISMATCHES_SQL = f"""
SELECT line, coalesce(files.n, 0) AS file_count, coalesce(topic.n, 0) AS topic_count,
       CASE WHEN topic_count < file_count THEN 'lost'
            WHEN file_count = 0 THEN 'unexpected' ELSE 'repeated' END AS finding
FROM (SELECT line, count(*) AS n FROM flight_lines WHERE {sql.IS_PUBLISHED} GROUP BY line) files
FULL JOIN (SELECT line, count(*) AS n FROM flight_messages WHERE line IS NOT NULL GROUP BY line)
    topic USING (line)
WHERE file_count <> topic_count
"""


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-route delay counts and means between the published files and the topic."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_route_delays(
        dataset.published_lines(), dataset.read("flight_messages")
    )


_PUBLISHED_LINES = sql.parse_lines(
    f"(SELECT * FROM flight_lines WHERE {sql.IS_PUBLISHED})"
)

RECONCILED_ROUTES_SQL = f"""
SELECT origin, dest,
       coalesce(b.delay_count, 0) AS batch_count, coalesce(s.delay_count, 0) AS stream_count,
       b.mean_delay AS batch_mean, s.mean_delay AS stream_mean,
       CASE WHEN stream_count = 0 THEN 'batch_only' WHEN batch_count = 0 THEN 'stream_only'
            WHEN batch_count = stream_count AND abs(batch_mean - stream_mean) <= 1e-6 THEN 'same'
            ELSE 'different' END AS finding
FROM {sql.mean_delay_by(_PUBLISHED_LINES, "origin, dest", "arr_delay")} b
FULL JOIN {sql.mean_delay_by(sql.MESSAGES, "origin, dest", "arr_delay")} s USING (origin, dest)
"""
