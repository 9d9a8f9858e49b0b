"""Load result files, with one key-value pair per line, into the serving tables."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lit,
    posexplode,
    split,
    struct,
    unix_micros,
    when,
)

from airtally import catalog
from airtally.functions.codes import display_code, concat_key, split_route_key
from airtally.functions.numbers import parse_decimal
from airtally.functions.text import split_on_whitespace
from airtally.operators.ranking import VALUE_SEPARATOR
from airtally.operators.rows import prevent_filter_pushdown, union_by_name
from airtally.session import run_concurrently
from airtally.sources.lines import read_numbered_lines
from airtally.sources.results import split_key_value
from airtally.sources.scratch import materialize
from airtally.sources.tables import TableStore, TableSpec

log = logging.getLogger(__name__)

_RANKING_QUESTIONS = (
    catalog.CARRIERS_BY_ORIGIN,
    catalog.DESTINATIONS_BY_ORIGIN,
    catalog.CARRIERS_BY_ROUTE,
)

# Tables that can be loaded from text. `load_id` records the run that wrote each row.
TARGET_TABLES = {
    question.table.name: replace(
        question.table, values={**question.table.values, "load_id": "bigint"}
    )
    for question in (*_RANKING_QUESTIONS, catalog.ROUTE_DELAY)
}


@dataclass(frozen=True)
class LoadReport:
    """Inserted and rejected line counts for one table."""

    inserted: int = 0
    rejected: int = 0


def load_result(
    store: TableStore, source: str, table_name: str, truncate: bool = False
) -> LoadReport:
    """Load a directory of result files into a serving table, in file name order."""
    if table_name not in TARGET_TABLES:
        raise ValueError(
            f"Cannot load {table_name!r}; choose from {', '.join(TARGET_TABLES)}"
        )
    lines = read_numbered_lines(store.spark, source).select(
        "line",
        lit(table_name).alias("target_table"),
        lit(None).cast("bigint").alias("load_id"),
        struct("file_name", "line_no").alias("position"),
        lit(False).alias("truncated_later"),
    )
    return _load_tables(store, lines, {table_name} if truncate else set()).get(
        table_name, LoadReport()
    )


def load_runs(
    store: TableStore, runs: DataFrame, lines: DataFrame
) -> dict[str, LoadReport]:
    """Apply load runs as if replayed sequentially in `started_at`, `load_id` order.

    The lines are scanned once and each table is written once, regardless of the number of runs,
    because only the latest accepted line per key after the table's last truncation is retained.
    Runs for unsupported tables and lines with no matching run are ignored.
    """
    run_sort_key = struct(unix_micros("started_at").alias("started"), "load_id")
    supported_runs = runs.filter(col("target_table").isin(*TARGET_TABLES)).withColumn(
        "run", run_sort_key
    )
    last_truncations_df = (
        supported_runs.filter("truncate_first")
        .groupBy("target_table")
        .agg(F.max("run"))
    )
    last_truncation_by_table = dict(
        last_truncations_df.collect()
    )  # At most one row per table.

    truncated_later = lit(False)
    for table_name, (started_micros, load_id) in last_truncation_by_table.items():
        cutoff = struct(
            _bigint_literal(started_micros).alias("started"),
            _bigint_literal(load_id).alias("load_id"),
        )
        truncated_later |= (col("target_table") == table_name) & (col("run") < cutoff)

    sequenced_lines = lines.join(supported_runs, "load_id").select(
        "line",
        "target_table",
        "load_id",
        struct("run", "line_no").alias("position"),
        truncated_later.alias("truncated_later"),
    )
    return _load_tables(store, sequenced_lines, set(last_truncation_by_table))


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def _load_tables(
    store: TableStore, lines: DataFrame, tables_to_truncate: set[str]
) -> dict[str, LoadReport]:
    value = col("value")
    requires_number = col("target_table") == catalog.ROUTE_DELAY.table.name
    is_valid = when(requires_number, parse_decimal(value).isNotNull()).otherwise(
        value.isNotNull()
    )
    entries_df = split_key_value(lines).withColumn("accepted", is_valid)

    is_retained = col("accepted") & ~col("truncated_later")
    per_key_df = entries_df.groupBy("target_table", "key").agg(
        F.max(when(is_retained, struct("position", "value", "load_id"))).alias("last"),
        count_if("accepted").alias("inserted"),
        count_if(~col("accepted")).alias("rejected"),
    )
    per_key_df = materialize(per_key_df, "loaded-keys")
    totals_df = per_key_df.groupBy("target_table").sum("inserted", "rejected")
    reports = {
        table_name: LoadReport(*counts) for table_name, *counts in totals_df.collect()
    }

    def write_table(table_name: str) -> None:
        table = store.table(TARGET_TABLES[table_name])
        latest_df = per_key_df.filter(
            (col("target_table") == table_name) & col("last").isNotNull()
        )
        serving_df = _build_table_rows(latest_df, table.spec)
        if table_name in tables_to_truncate:
            table.reload(serving_df)
        else:
            table.upsert(serving_df)
        log.info("%s: %s", table_name, reports.get(table_name, LoadReport()))

    run_concurrently(store.spark, write_table, tables_to_truncate | set(reports))
    return reports


def _build_table_rows(entries_df: DataFrame, spec: TableSpec) -> DataFrame:
    key_columns = split_route_key(col("key")) if len(spec.keys) > 1 else ["key"]
    return entries_df.select(*key_columns, "last.value", "last.load_id").toDF(
        *spec.layout
    )


def read_loaded_rows(store: TableStore) -> DataFrame:
    """Union all target tables, with each row's string key and the ID of the run that wrote it."""

    def read_table(spec: TableSpec) -> DataFrame:
        value_column = next(iter(spec.values))
        return store.read(spec).select(
            lit(spec.name).alias("target_table"),
            concat_key(*spec.keys).alias("row_key"),
            col(value_column).alias(
                value_column if value_column == "arrival_delay" else "ranking"
            ),
            "load_id",
        )

    combined_df = union_by_name(map(read_table, TARGET_TABLES.values()))
    return combined_df.select(
        "target_table", "row_key", "ranking", "arrival_delay", "load_id"
    )


def parse_ranking_items(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode the input lines for ranking tables into one row per valid `code=number` item.

    The input is external, so each item must contain exactly one "=". Invalid items are dropped
    after ranking, leaving gaps in `rank`. Codes keep their original case.
    """
    ranking_runs = runs.filter(
        col("target_table").isin(*(q.table.name for q in _RANKING_QUESTIONS))
    )
    entries_df = split_key_value(
        lines.join(ranking_runs.select("load_id", "target_table"), "load_id")
    )
    has_route_key = col("target_table") == catalog.CARRIERS_BY_ROUTE.table.name
    origin, dest = split_route_key(col("key"))
    keyed_df = entries_df.withColumns(
        {
            "origin": when(has_route_key, origin).otherwise(col("key")),
            "dest": when(has_route_key, dest),
        }
    )

    parts = split("item", VALUE_SEPARATOR, 2)
    items_df = keyed_df.select(
        "*", posexplode(split_on_whitespace(col("value"))).alias("index", "item")
    ).select(
        "load_id",
        "line_no",
        (col("index") + 1).alias("rank"),
        "origin",
        "dest",
        get(parts, 0).alias("code"),
        display_code(get(parts, 0)).alias("display_code"),
        parse_decimal(get(parts, 1)).alias("mean_delay"),
    )
    return prevent_filter_pushdown(items_df).filter(
        (col("code") != "") & col("mean_delay").isNotNull()
    )
