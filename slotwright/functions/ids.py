"""Identifier expressions: UUID checks, stable ids and the MD5 hash bucket.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and give the same value on every task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A canonical 8-4-4-4-12 hexadecimal UUID in either letter case.  `\z` and not
# `$`, because Java's `$` also matches before a final line break.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
NIL_UUID = "00000000-0000-0000-0000-000000000000"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c: Column | str) -> Column:
    """True when the value is a canonical UUID; false for null."""
    c = col_(c)
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def is_nil_uuid(c: Column | str) -> Column:
    return F.coalesce(F.lower(col_(c)) == F.lit(NIL_UUID), F.lit(False))


def uuid_key(c: Column | str) -> Column:
    """The lower-cased value when it is a canonical UUID, else null."""
    c = col_(c)
    return F.when(is_uuid(c), F.lower(c))


def uuid_from_md5(c: Column) -> Column:
    """Format the MD5 digest of a string as an 8-4-4-4-12 UUID string."""
    return _dashed(F.md5(c))


def _dashed(h: Column) -> Column:
    """32 hexadecimal digits written as a UUID."""
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def pack_id(c: Column | str) -> Column:
    """An id in fewer bytes: 16 for a lower-case UUID, which written out takes 36.

    Any other text is kept as it is, with 17 zero bytes behind it, so two ids
    are packed alike only when they are equal; `unpack_id` gives the text back.
    """
    c = col_(c)
    return F.when(c.rlike(UUID_PATTERN.replace("A-F", "")), F.unhex(F.replace(c, F.lit("-"), F.lit("")))).otherwise(
        F.concat(c.cast("binary"), F.unhex(F.lit("00" * 17))))


def unpack_id(c: Column | str) -> Column:
    """The id that `pack_id` was given."""
    c = col_(c)
    text = F.substring(c, F.lit(1), F.length(c) - F.lit(17)).cast("string")
    return F.when(F.length(c) == 16, _dashed(F.lower(F.hex(c)))).when(c.isNotNull(), text)


def stable_id(namespace: str, *parts: Column | str) -> Column:
    """A UUID-shaped id that depends only on `namespace` and the parts.

    New rows get ids derived from their natural key (a slot from its room and
    start, a booking from its request), so a retried task or a rerun of the
    job produces the same ids instead of fresh random ones.
    """
    cols = [F.coalesce(col_(p).cast("string"), F.lit("")) for p in parts]
    return uuid_from_md5(F.concat_ws(":", F.lit(namespace), *cols))


def md5_hash32(c: Column | str) -> Column:
    """Integer value of the first 8 hex digits of MD5 of the UTF-8 bytes.

    The range is 0..4294967295, so it is carried as a bigint and never
    overflows in `abs` or `pmod`.
    """
    return F.conv(F.substring(F.md5(col_(c)), 1, 8), 16, 10).cast("bigint")
