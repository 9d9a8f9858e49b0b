"""Sketch and model queries. Results can vary, so tests check guarantees, not exact values."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import models, sketches
from airtally.queries.dataset import Dataset, Workspace
from airtally.schema import ROUTE_FIELDS
from airtally.session import SKETCH_AGGREGATION_SETTINGS, temporary_settings
from airtally.sources.scratch import materialize
from airtally.sources.tables import TableSpec

log = logging.getLogger(__name__)

FIRST_TEST_YEAR = 2008

SERVICE_SKETCHES = TableSpec(
    "service_sketches", {"origin": "string", "flight_year": "int"}, {"sketch": "binary"}
)


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival delay for each route."""
    quantiles = sketches.estimate_arrival_quantiles(
        Dataset(spark, data_dir).flights(), ROUTE_FIELDS
    )
    with temporary_settings(spark, SKETCH_AGGREGATION_SETTINGS):
        return materialize(quantiles, "route-quantiles")


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct services per airport, by year and overall, from stored yearly sketches."""
    table = Workspace(spark).store.table(SERVICE_SKETCHES)
    with temporary_settings(spark, SKETCH_AGGREGATION_SETTINGS):
        table.upsert(
            sketches.build_service_sketches(Dataset(spark, data_dir).flights())
        )
    return sketches.estimate_distinct_services(table.read())


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for at least 0.1% of all flights."""
    return sketches.estimate_busiest_routes(Dataset(spark, data_dir).flights())


def carrier_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate carrier and airport effects on departure delay."""
    return models.estimate_carrier_airport_effects(Dataset(spark, data_dir).flights())


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's late-arrival probability from 2008 on, training on earlier years."""
    backtest = models.backtest_late_arrivals(
        Dataset(spark, data_dir).flights(), FIRST_TEST_YEAR
    )
    log.info("Log loss of late arrival predictions: %s", backtest.errors)
    return backtest.predictions


def airport_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts and actuals of mean departure delay per airport from 2008 on."""
    backtest = models.backtest_delay_forecast(
        Dataset(spark, data_dir).flights(), FIRST_TEST_YEAR
    )
    log.info("Mean squared error of delay forecasts: %s", backtest.errors)
    return backtest.predictions


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their time-of-day departure delay profiles."""
    return models.cluster_delay_profiles(Dataset(spark, data_dir).flights())


def unflown_route_delay_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's arrival delay and rank on routes it does not yet operate."""
    return models.estimate_unflown_route_delays(Dataset(spark, data_dir).flights())
