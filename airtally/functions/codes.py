"""Column expressions for carrier and airport codes and the composite keys built from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    get,
    lit,
    nullif,
    split,
    substring_index,
    upper,
    when,
)

# Used in text formats: the placeholder for spaces within a field, and the composite key separator.
SPACE_PLACEHOLDER = "~"
KEY_SEPARATOR = "_"

# ASCII and Unicode whitespace characters.
ASCII_WHITESPACE = "\t\n\v\f\r "
UNICODE_WHITESPACE = (
    f"{ASCII_WHITESPACE}\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def normalize_code(code: Column) -> Column:
    """Uppercase a code from a flight record, returning NULL if it is empty."""
    return when(code != "", upper(code))


def normalize_key(raw_key: Column) -> Column:
    """Trim Unicode whitespace from a user-supplied code and uppercase it; return NULL if empty."""
    return nullif(upper(btrim(raw_key, lit(UNICODE_WHITESPACE))), lit(""))


def display_code(code: Column) -> Column:
    """Strip the suffix that disambiguates reused codes, e.g. "N0~(1)" becomes "N0"."""
    return substring_index(code, SPACE_PLACEHOLDER, 1)


def concat_key(*parts: Column | str) -> Column:
    """Concatenate the parts into a composite key, e.g. "BOS_ATL". Only needed for text exports."""
    return concat_ws(KEY_SEPARATOR, *parts)


def split_route_key(key: Column) -> tuple[Column, Column]:
    """Split a key into origin and dest on the first separator. Dest is NULL if there is none."""
    parts = split(key, KEY_SEPARATOR, 2)
    return get(parts, 0), get(parts, 1)
