"""Validation, generation and pseudonymization of player and match ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    shiftrightunsigned,
    substring,
)

# Matches a lowercase UUID v4.
UUID_V4_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
UUID_LENGTH = 36

MATCH_PREFIX_LENGTH = 3

# Hot path: evaluated twice per log row. JVM regexes run twice as fast with enumerated characters
# instead of ranges and with {n,} instead of {n}; a separate length check keeps the counts exact.
# Unlike $, the \z anchor rejects a trailing newline.
_FAST_UUID_V4_PATTERN = rf"\A{UUID_V4_PATTERN}\z".replace(
    "0-9a-f", "0123456789abcdef"
).replace("}", ",}")


def is_uuid_v4(text: Column) -> Column:
    """Check whether ``text`` is exactly a lowercase UUID v4, without trimming or case folding."""
    return (octet_length(text) == UUID_LENGTH) & text.rlike(_FAST_UUID_V4_PATTERN)


def match_prefix(match_id: Column) -> Column:
    """Return the match id prefix used as the bucket key."""
    return substring(match_id, 1, MATCH_PREFIX_LENGTH)


def keyed_uuid(key: str, *parts: Column | str) -> Column:
    """Hash ``parts`` into a deterministic UUID v4 that cannot be computed without ``key``."""
    # Slicing binary is faster than slicing a string, which requires counting characters first.
    hex_digest = sha2(concat_ws("|", lit(key), *parts), 256).cast("binary")
    variant = (crc32(hex_digest.substr(33, 8)) % 4).cast("int")
    return concat(
        hex_digest.substr(1, 8),
        lit(b"-"),
        hex_digest.substr(9, 4),
        lit(b"-4"),
        hex_digest.substr(13, 3),
        lit(b"-"),
        lit(b"89ab").substr(variant + 1, lit(1)),
        hex_digest.substr(16, 3),
        lit(b"-"),
        hex_digest.substr(19, 12),
    ).cast("string")


def uuid_from_bits(high: Column, low: Column) -> Column:
    """Build a UUID v4 from two 64-bit integers, replacing six bits with the version and variant."""
    # The leading hex digit of each half is 4 or at least 8, so hex() always returns 16 digits.
    with_version = shiftrightunsigned(high, 4).bitwiseOR(4 << 60)
    with_variant = shiftrightunsigned(low, 2).bitwiseOR(-(1 << 63))
    digits = lower(concat(F.hex(with_version), F.hex(with_variant))).cast("binary")
    first, *rest = (
        digits.substr(*group) for group in ((5, 8), (13, 4), (1, 4), (17, 4), (21, 12))
    )
    hyphenated = (part for group in rest for part in (lit(b"-"), group))
    return concat(first, *hyphenated).cast("string")
