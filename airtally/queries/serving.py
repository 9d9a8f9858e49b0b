"""Reports and lookups that load serving tables from the typed flights and then query them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally import catalog
from airtally.jobs import batch, serving
from airtally.operators.rows import union_by_name
from airtally.queries import sql
from airtally.queries.dataset import Dataset, Workspace


def serve_overall_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each of the airport, carrier and weekday reports."""
    reports = {
        "airports": catalog.TOP_AIRPORTS,
        "carriers": catalog.TOP_CARRIERS,
        "weekdays": catalog.WEEKDAY_DELAY,
    }
    store = Workspace(spark).store
    batch.reload_tables(
        list(reports.values()), Dataset(spark, data_dir).flights(), store
    )

    def build_report_rows(title: str) -> DataFrame:
        report_df = serving.build_report(store, reports[title].name).toDF(
            "rank", "item", "score"
        )
        return report_df.select(
            lit(title).alias("report"),
            "rank",
            col("item").cast("string"),
            col("score").cast("double"),
        )

    return union_by_name(map(build_report_rows, reports))


OVERALL_REPORTS_SQL = f"""
SELECT report, rank::INT AS rank, item, score FROM (
    SELECT 'airports' AS report, row_number() OVER (ORDER BY popularity DESC, airport DESC) AS rank,
           airport AS item, popularity::DOUBLE AS score
    FROM {sql.airport_popularity(sql.FLIGHTS)}
    UNION ALL
    SELECT 'carriers', row_number() OVER (ORDER BY mean_delay, carrier), carrier, mean_delay
    FROM {sql.mean_delay_by(sql.FLIGHTS, "carrier", "arr_delay")}
    UNION ALL
    SELECT 'weekdays', row_number() OVER (ORDER BY weekday), weekday::VARCHAR, mean_delay
    FROM {sql.mean_delay_by(sql.FLIGHTS, "weekday", "arr_delay")})
WHERE rank <= 10
"""


def _run_lookup(
    data: Dataset, question: catalog.AggregateQuestion, requests: str
) -> DataFrame:
    store = Workspace(data.spark).store
    batch.reload_tables([question], data.flights(), store)
    return serving.lookup(store, question, data.read(requests))


def _ranking_lookup_sql(requests: str, join_keys: str, member: str, delay: str) -> str:
    return f"""
SELECT request_id, {join_keys}, rank, split_part({member}, '~', 1) AS {member}, mean_delay
FROM {requests} r JOIN {sql.top_ten(sql.FLIGHTS, join_keys, member, delay)} t USING ({join_keys})
"""


def lookup_origin_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the carriers with the lowest mean departure delay from each requested airport."""
    return _run_lookup(
        Dataset(spark, data_dir), catalog.CARRIERS_BY_ORIGIN, "origin_requests"
    )


ORIGIN_CARRIERS_SQL = _ranking_lookup_sql(
    sql.ORIGIN_REQUESTS, "origin", "carrier", "dep_delay"
)


def lookup_origin_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the destinations with the lowest mean departure delay from each requested airport."""
    return _run_lookup(
        Dataset(spark, data_dir), catalog.DESTINATIONS_BY_ORIGIN, "origin_requests"
    )


ORIGIN_DESTINATIONS_SQL = _ranking_lookup_sql(
    sql.ORIGIN_REQUESTS, "origin", "dest", "dep_delay"
)


def lookup_route_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the carriers with the lowest mean arrival delay on each requested route."""
    return _run_lookup(
        Dataset(spark, data_dir), catalog.CARRIERS_BY_ROUTE, "route_requests"
    )


ROUTE_CARRIERS_SQL = _ranking_lookup_sql(
    sql.ROUTE_REQUESTS, "origin, dest", "carrier", "arr_delay"
)


def lookup_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the mean arrival delay on each requested route."""
    return _run_lookup(Dataset(spark, data_dir), catalog.ROUTE_DELAY, "route_requests")


ROUTE_DELAY_SQL = f"""
SELECT request_id, origin, dest, mean_delay
FROM {sql.ROUTE_REQUESTS} r
JOIN {sql.mean_delay_by(sql.FLIGHTS, "origin, dest", "arr_delay")} t USING (origin, dest)
"""
