"""Read and write result files, which hold one tab-separated key-value pair per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get

from airtally.functions.codes import concat_key
from airtally.functions.numbers import parse_decimal
from airtally.functions.text import split_at_last, split_on_whitespace
from airtally.sources.lines import read_lines, write_lines


def write_result(
    df: DataFrame, keys: Sequence[str], value_col: str, output: str
) -> str:
    """Overwrite `<output>/lines` with one line per row and return that path."""
    line = concat_ws("\t", concat_key(*keys), value_col)
    return write_lines(df.select(line.alias("line")), output, keep_names=False)


def split_key_value(lines: DataFrame) -> DataFrame:
    """Replace `line` with `key` and `value` columns by splitting at the first whitespace.

    Leading and trailing whitespace is ignored. A line with only a key has a NULL value.
    """
    parts = split_on_whitespace(col("line"), limit=2)
    return lines.withColumns({"key": get(parts, 0), "value": get(parts, 1)}).drop(
        "line"
    )


def read_result(spark: SparkSession, path: str, numeric: bool = False) -> DataFrame:
    """Read a directory of result files into `key` and `value` columns.

    With `numeric`, the text after the last tab is parsed as a double, so any key is kept intact.
    """
    lines = read_lines(spark, path)
    if not numeric:
        return split_key_value(lines).select("key", "value")
    key, raw_value = split_at_last(col("line"), "\t")
    return lines.select(key.alias("key"), parse_decimal(raw_value).alias("value"))
