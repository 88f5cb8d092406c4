"""Hashed surrogate keys.

Keys are the signed 64-bit XXH64 (seed 0) of UTF-8 text. Spark's built-in
``xxhash64`` starts from seed 42 and feeds each argument's hash in as the next
argument's seed, so hashing a fixed long first whose seed-42 hash is 0 turns
the second argument into a plain seed-0 XXH64 of its bytes. This keeps key
generation inside whole-stage codegen, with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A long whose seed-42 xxhash64 is 0; hashing it first yields seed-0 XXH64.
SEED0 = -365884300664092260

# Synthetic brand ids live in -2147483647..-2; -1 means "no brand at all".
BRAND_ID_MODULUS = 2147483646

# Text layout of the extracted_at timestamp inside the snapshot key.
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def xxh64(text: Column) -> Column:
    """Signed seed-0 XXH64 of a string's UTF-8 bytes; NULL for NULL text."""
    return F.when(text.isNotNull(), F.xxhash64(F.lit(SEED0), text))


def surrogate_key(*parts: Column, sep: str | None = None) -> Column:
    """XXH64 of the concatenated parts (no separator by default); NULL if any part is NULL."""
    text = F.concat(*parts) if sep is None else F.concat_ws(sep, *parts)
    return xxh64(text)


def flag_text(flag: Column) -> Column:
    """A boolean written as 'true' or 'false', as it appears inside hashed keys."""
    return F.when(flag, F.lit("true")).when(~flag, F.lit("false"))


def snapshot_key(product_id: Column, extracted_at: Column) -> Column:
    """Key of one product snapshot: product id in decimal, then the time with six fraction digits."""
    return surrogate_key(product_id.cast("string"), F.date_format(extracted_at, SNAPSHOT_TIME_FORMAT))


def category_key(path: Column) -> Column:
    """Key of a category path."""
    return xxh64(path)


def delivery_key(order_route: Column, freeship_campaign: Column, fastest_delivery_time: Column,
                 express: Column, nextday: Column, normal: Column) -> Column:
    """Key of a delivery combination: three texts then three flags, with no separator."""
    return surrogate_key(F.coalesce(order_route, F.lit("")), F.coalesce(freeship_campaign, F.lit("")),
                         F.coalesce(fastest_delivery_time, F.lit("")),
                         flag_text(express), flag_text(nextday), flag_text(normal))


def synthetic_brand_id(brand_name: Column) -> Column:
    """Negative id for a brand known only by name: -(|h| mod m + 2), h the hash of the lower-cased name.

    The remainder is taken before the absolute value so the minimum long never overflows.
    """
    h = xxh64(F.lower(brand_name))
    return -(F.abs(h % F.lit(BRAND_ID_MODULUS)) + F.lit(2))
