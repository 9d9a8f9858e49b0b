"""Queries that ingest raw files into cleaned lines, typed tables, the topic and serving tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally import catalog
from airtally.jobs import batch, ingest, loader, serving
from airtally.operators.extraction import extract_archives
from airtally.plans import deliveries
from airtally.plans.flights import parse_flights
from airtally.queries import sql
from airtally.queries.dataset import Dataset, Workspace
from airtally.schema import FLIGHT_SCHEMA
from airtally.sources.deliveries import read_archives
from airtally.sources.lines import read_lines, write_flight_lines

# Positions of the weekday, carrier and arrival delay columns in the raw CSV files.
WEEKDAY_CARRIER_DELAY_POSITIONS = (4, 6, 37)


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one cleaned line per record from the ZIP archives, skipping corrupt input."""
    source = Dataset(spark, data_dir).path("flight_archives")
    extracted = ingest.ingest_archives(
        spark, source, Workspace(spark).output, keep_names=False
    )
    return deliveries.get_extracted_lines(extracted)


def ingest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archives, raw bytes, cleaned bytes and lines processed during ingestion."""
    archives = read_archives(spark, Dataset(spark, data_dir).path("flight_archives"))
    return deliveries.ingest_statistics(extract_archives(archives, with_lines=False))


def ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives and members that need redelivery, with the failure reason for each."""
    archives = read_archives(spark, Dataset(spark, data_dir).path("flight_archives"))
    return deliveries.get_extraction_failures(
        extract_archives(archives, with_lines=False)
    )


def extract_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weekday, carrier and arrival delay from each record in the raw CSV files."""
    source = Dataset(spark, data_dir).path("csv_files")
    extracted = ingest.extract_csv_columns(
        spark,
        source,
        Workspace(spark).output,
        WEEKDAY_CARRIER_DELAY_POSITIONS,
        keep_names=False,
    )
    return deliveries.get_extracted_lines(extracted).drop("member_name")


def archives_to_route_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's top ten carriers end to end, from ZIP archives to the serving table."""
    workspace = Workspace(spark)
    question = catalog.CARRIERS_BY_ROUTE
    source = Dataset(spark, data_dir).path("flight_archives")
    extracted = ingest.ingest_archives(
        spark, source, workspace.output, keep_names=False
    )
    lines = deliveries.get_extracted_lines(extracted)
    batch.reload_tables(
        [question], parse_flights(lines, question.fields), workspace.store
    )
    return serving.read_answer(workspace.store, question)


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cleaned lines into a typed flights table partitioned by year and read it back."""
    source = Dataset(spark, data_dir).path("flight_lines")
    return ingest.build_flight_table(spark, source, Workspace(spark).output)


PARSED_LINES_SQL = (
    f"SELECT file_name, line_no, {', '.join(FLIGHT_SCHEMA)} FROM {sql.LINES}"
)


def export_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed flights to text files and parse them back as the line-based jobs would."""
    export_dir = write_flight_lines(
        Dataset(spark, data_dir).flights(), Workspace(spark).output
    )
    return parse_flights(read_lines(spark, export_dir))


EXPORTED_FLIGHTS_SQL = f"""
SELECT flight_year, flight_month, flight_day, weekday, replace(carrier, ' ', '~') AS carrier,
       replace(origin, ' ', '~') AS origin, replace(dest, ' ', '~') AS dest,
       dep_time, dep_delay, arr_delay
FROM {sql.FLIGHTS}
"""


def publish_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 2008 files to a new topic and return its messages."""
    topic = Workspace(spark).topic
    ingest.publish_lines(spark, Dataset(spark, data_dir).path("flight_lines"), topic)
    return topic.read().select("line")


PUBLISHED_LINES_SQL = f"SELECT line FROM flight_lines WHERE {sql.IS_PUBLISHED}"


def load_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loader runs and return the rows of the four loadable serving tables."""
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark).store
    loader.load_runs(store, dataset.read("load_runs"), dataset.read("load_lines"))
    return loader.read_loaded_rows(store)


_LOADED_ENTRIES = f"""(
    SELECT *, regexp_split_to_array(stripped, '{sql.ASCII_SPACE}+') AS tokens,
           nullif(regexp_extract(stripped, '(?s){sql.ASCII_SPACE}+(.*)', 1), '') AS value
    FROM (SELECT *, regexp_replace(line, '^{sql.ASCII_SPACE}+|{sql.ASCII_SPACE}+$', '', 'g')
                    AS stripped
          FROM load_lines JOIN load_runs USING (load_id)))"""

_IS_RANKING = """target_table IN (
    'top_carriers_by_origin', 'top_destinations_by_origin', 'top_carriers_by_route')"""

LOADED_ROWS_SQL = f"""
SELECT target_table, tokens[1] AS row_key,
       CASE WHEN {_IS_RANKING} THEN value END AS ranking,
       CASE WHEN target_table = 'arrival_delay_by_route'
            THEN {sql.parse_decimal("value")} END AS arrival_delay,
       load_id
FROM {_LOADED_ENTRIES} e
WHERE (ranking IS NOT NULL OR arrival_delay IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM load_runs later
                  WHERE later.truncate_first AND later.target_table = e.target_table
                    AND (later.started_at, later.load_id) > (e.started_at, e.load_id))
QUALIFY row_number() OVER (
    PARTITION BY target_table, row_key ORDER BY started_at DESC, load_id DESC, line_no DESC) = 1
"""


def unpack_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ranking lines in the loader input into one row per valid item."""
    dataset = Dataset(spark, data_dir)
    return loader.parse_ranking_items(
        dataset.read("load_runs"), dataset.read("load_lines")
    )


RANKING_ITEMS_SQL = f"""
WITH items AS (
    SELECT load_id, line_no, tokens[1] AS row_key, unnest(tokens[2:]) AS item,
           unnest(range(1, len(tokens)))::INT AS rank,
           CASE WHEN target_table = 'top_carriers_by_route' THEN strpos(tokens[1], '_') END AS cut
    FROM {_LOADED_ENTRIES} WHERE {_IS_RANKING})
SELECT load_id, line_no, rank,
       CASE WHEN cut > 0 THEN left(row_key, cut - 1) ELSE row_key END AS origin,
       CASE WHEN cut > 0 THEN substr(row_key, cut + 1) END AS dest,
       split_part(item, '=', 1) AS code, split_part(code, '~', 1) AS display_code,
       {sql.parse_decimal("split_part(item, '=', 2)")} AS mean_delay
FROM items
WHERE len(string_split(item, '=')) = 2 AND code <> '' AND mean_delay IS NOT NULL
"""
