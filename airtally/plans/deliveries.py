"""Views over the output of `operators.extraction` for delivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    substring_index,
    zeroifnull,
)

CLEANED_SUFFIX = ".txt"

_CSV_FILE_KEY = ["delivery_id", "member_no"]


def cleaned_file_name() -> Column:
    """Return the cleaned file name for a CSV file: `2008/april.csv` becomes `april.csv.txt`."""
    csv_name = substring_index(coalesce("member_name", "file_path"), "/", -1)
    return concat(csv_name, lit(CLEANED_SUFFIX))


def get_extracted_lines(extracted: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the cleaned lines of valid CSV files, each with its file, member and record number.

    `extracted` is read twice, so it should be materialized.
    """
    failed = extracted.filter(col("problem").isNotNull()).select(_CSV_FILE_KEY)
    chunks = extracted.filter(col("kind") == "chunk").join(
        failed, _CSV_FILE_KEY, "left_anti"
    )
    lines = chunks.select("*", posexplode("lines").alias("offset", "line"))
    line_no = (col("first_line_no") + col("offset")).alias("line_no")
    return lines.select("file_path", "member_name", line_no, "line", *extra_cols)


def get_extraction_failures(extracted: DataFrame) -> DataFrame:
    """Return failed files and members with the reason. File-level rows have no `member_name`."""
    failed = extracted.filter(col("problem").isNotNull())
    return failed.select("file_path", "member_name", "problem")


def ingest_statistics(extracted: DataFrame) -> DataFrame:
    """Return one row with the archive count, raw CSV bytes, and cleaned byte and line counts."""
    metric_cols = ("raw_bytes", "cleaned_bytes", "line_count")
    return extracted.agg(
        count_if(col("kind") == "file").alias("archives"),
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols),
    )
