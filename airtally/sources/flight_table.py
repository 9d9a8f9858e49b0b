"""The typed flight table, stored as Parquet at `<output>/flights` and partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from airtally.schema import FLIGHT_SCHEMA, to_ddl

FLIGHT_TABLE = "flights"
YEAR_PARTITION = "year"

# A source file with misaligned columns can put any number in the year field. Years outside this
# range share the NULL partition, to avoid creating a directory for each invalid value.
_PARTITION_YEAR_RANGE = (1900, 2099)

# `line_no` is NULL for flights appended by a streaming job.
_TABLE_SCHEMA = {"file_name": "string", "line_no": "bigint", **FLIGHT_SCHEMA}


def with_year_partition(flights: DataFrame) -> DataFrame:
    """Add the year partition column."""
    year = col("flight_year")
    return flights.withColumn(
        YEAR_PARTITION, when(year.between(*_PARTITION_YEAR_RANGE), year)
    )


def read_flight_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the normalized flights with their source file names and line numbers.

    `flight_year` comes from the partition column when non-NULL, so filters on it prune partitions.
    """
    reader = spark.read.schema(to_ddl({**_TABLE_SCHEMA, YEAR_PARTITION: "int"}))
    flights = reader.parquet(f"{output}/{FLIGHT_TABLE}")
    partition_col = col(YEAR_PARTITION)
    valid_year_flights = flights.filter(partition_col.isNotNull()).withColumn(
        "flight_year", partition_col
    )
    return valid_year_flights.union(flights.filter(partition_col.isNull())).select(
        *_TABLE_SCHEMA
    )
