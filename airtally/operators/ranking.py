"""Rankings within groups, and their packed string format `code=value code=value`."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    zeroifnull,
)

from airtally.functions.numbers import all_digits, parse_decimal
from airtally.functions.text import split_at_last

# Packed format: items are separated by a space, and a code from its value by an equals sign.
ITEM_SEPARATOR = " "
VALUE_SEPARATOR = "="

# Escapes spaces in codes from typed tables. Codes from cleaned lines never contain spaces.
_SPACE_PLACEHOLDER = "\N{SYMBOL FOR SPACE}"

NumberFormat = Callable[[Column], Column]


def rank_within_group(
    df: DataFrame, keys: Sequence[str], member_col: str, value_col: str
) -> DataFrame:
    """Add a 1-based `rank` per group, by ascending `value_col` with ties broken by `member_col`."""
    window = Window.partitionBy(*keys).orderBy(value_col, member_col)
    return df.withColumn("rank", row_number().over(window))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], member_col: str, value_col: str, n: int
) -> DataFrame:
    """Return the `n` members with the lowest values in each group, with their `rank`.

    Spark limits each group to `n` rows per task before the shuffle.
    """
    ranked = rank_within_group(df, keys, member_col, value_col).filter(col("rank") <= n)
    return ranked.select(*keys, "rank", member_col, value_col)


def top_n_overall(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows in order, with their `rank`, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def pack_ranking(
    ranked: DataFrame,
    keys: Sequence[str],
    member_col: str,
    packed_col: str,
    number_format: NumberFormat = all_digits,
) -> DataFrame:
    """Serialize each group's members and their `mean_delay` into `packed_col`, in rank order.

    The input must be a top-N result, which bounds the size of the list collected per group.
    """
    code = replace(member_col, lit(ITEM_SEPARATOR), lit(_SPACE_PLACEHOLDER))
    item = concat_ws(VALUE_SEPARATOR, code, number_format(col("mean_delay")))
    items = sort_array(collect_list(struct("rank", item.alias("item"))))["item"]
    return ranked.groupBy(*keys).agg(
        array_join(items, ITEM_SEPARATOR).alias(packed_col)
    )


def unpack_ranking(
    df: DataFrame, keys: Sequence[str], member_col: str, packed_col: str
) -> DataFrame:
    """Parse `pack_ranking` output into one row per item, dropping items with no code or value."""
    items = df.select(
        *keys,
        posexplode(split(packed_col, f"{ITEM_SEPARATOR}+")).alias("position", "item"),
    )
    code, value = split_at_last(col("item"), VALUE_SEPARATOR)
    ranked = items.select(
        *keys,
        (col("position") + 1).alias("rank"),
        replace(code, lit(_SPACE_PLACEHOLDER), lit(ITEM_SEPARATOR)).alias(member_col),
        parse_decimal(value).alias("mean_delay"),
    )
    return ranked.filter((col(member_col) != "") & col("mean_delay").isNotNull())


def sum_packed_values(packed_col: str) -> Column:
    """Return the sum of the values in a packed ranking."""

    def add_item_value(acc: Column, item: Column) -> Column:
        _, value = split_at_last(item, VALUE_SEPARATOR)
        return acc + zeroifnull(parse_decimal(value))

    return aggregate(split(packed_col, ITEM_SEPARATOR), lit(0.0), add_item_value)
