"""Column-level cleaning rules of the staging layer.

Every function maps Columns to a Column with built-in expressions only, so the
whole staging projection compiles into one codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.keys import synthetic_brand_id

# Characters stripped from both ends of every text: space, tab, newline, CR, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Flag values that mean true, compared after lower-casing.
TRUE_WORDS = ("true", "1")

# Default for texts that are missing after cleaning, and for the free-shipping campaign.
UNKNOWN = "unknown"
NO_CAMPAIGN = "none"

TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_DIGITS = r"^\d{8}$"


def trim_blank(col: Column) -> Column:
    """Text of a value with surrounding white space removed; blank becomes NULL."""
    return F.nullif(F.btrim(col.cast("string"), F.lit(WHITESPACE)), F.lit(""))


def repr_field(text: Column, key: str) -> Column:
    """String value of ``key`` in a nested value written as Python repr or JSON text.

    Either quote style is accepted for the key and the value (repr double-quotes
    a value holding an apostrophe); the value runs to the matching closing
    quote. An empty or missing value gives NULL.
    """
    pattern = r"""['"]""" + key + r"""['"]\s*:\s*(['"])(.*?)\1"""
    return F.when(text.contains(key), F.nullif(F.regexp_extract(text, pattern, 2), F.lit("")))


def badge_text(badges: Column, code: str) -> Column:
    """Text of the first badge with the given code, staying within that badge's braces."""
    pattern = (r"""['"]code['"]\s*:\s*['"]""" + code
               + r"""['"][^{}]*?['"]text['"]\s*:\s*(['"])(.*?)\1""")
    return F.when(badges.contains(code), F.nullif(F.regexp_extract(badges, pattern, 2), F.lit("")))


def recover_brand_name(name: Column, impression: Column, badges: Column) -> Column:
    """Brand name from the column, else the impression text, else the brand badge."""
    return F.coalesce(name, repr_field(impression, "brand_name"), badge_text(badges, "brand_name"))


def recover_origin(origin: Column, impression: Column) -> Column:
    """Origin from the column, else the impression text."""
    return F.coalesce(origin, repr_field(impression, "origin"))


def brand_resolution_source(raw_brand_id: Column, name: Column, impression: Column,
                            badges: Column) -> Column:
    """Which input gave a row its brand: 'id', 'name', 'impression', 'badge' or 'none'."""
    return (F.when(raw_brand_id.isNotNull(), F.lit("id"))
            .when(name.isNotNull(), F.lit("name"))
            .when(repr_field(impression, "brand_name").isNotNull(), F.lit("impression"))
            .when(badge_text(badges, "brand_name").isNotNull(), F.lit("badge"))
            .otherwise(F.lit("none")))


def whole_number(text_or_number: Column) -> Column:
    """A value read as a double and rounded to a bigint; NULL when it is not numeric."""
    return F.round(text_or_number.try_cast("double")).try_cast("bigint")


def resolve_brand_id(raw_brand_id: Column, brand_name: Column) -> Column:
    """The given brand id; else a synthetic negative id from the name; else -1."""
    return F.coalesce(whole_number(raw_brand_id),
                      F.when(brand_name.isNotNull(), synthetic_brand_id(brand_name)),
                      F.lit(-1).cast("bigint"))


def parse_quantity_sold(text: Column) -> Column:
    """Cumulative counter: digits after the value key, else the whole text as int, else 0."""
    digits = F.when(text.contains("value"), F.regexp_extract(text, r"""['"]value['"]:\s*(\d+)""", 1))
    return F.coalesce(digits.try_cast("int"), text.try_cast("int"), F.lit(0))


def parse_flag(col: Column, dtype: T.DataType | None = None) -> Column:
    """True only for 'true' (any case) or '1'; everything else, NULL included, is false.

    With the column's type known, booleans and integers skip the text round trip.
    """
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.coalesce(col == 1, F.lit(False))
    return F.coalesce(F.lower(trim_blank(col)).isin(*TRUE_WORDS), F.lit(False))


def parse_snapshot_time(text: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' text as that time, else a valid yyyyMMdd date at midnight, else NULL."""
    as_time = F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))
    as_date = F.when(text.rlike(DATE_DIGITS),
                     F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2),
                                 F.substring(text, 7, 2)).try_cast("date"))
    return F.coalesce(as_time, as_date.cast("timestamp_ntz"))


def path_levels(path: Column, depth: int = 4) -> list[Column]:
    """The first ``depth`` '/'-separated segments; missing levels are NULL, deeper ones ignored."""
    parts = F.split(path, "/")
    return [F.get(parts, i) for i in range(depth)]


def counter_delta(current: Column, previous: Column) -> Column:
    """Non-negative change of a cumulative counter; 0 without a previous value or when it fell."""
    return F.when(previous.isNotNull() & (current >= previous), current - previous).otherwise(F.lit(0))
