"""Binary encoding of ids, so they are shuffled as 16 bytes instead of 36 characters.

Logs are unsorted, so nearly every row of a large log reaches the shuffle, and ids make up most of
each row. Packing them halves network and disk I/O.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    replace,
    substr,
    to_binary,
    unhex,
    when,
)

from fragboard.functions.ids import is_uuid_v4

ID_COLUMNS = ("match_id", "player_id")

Operator = Callable[..., DataFrame]

# The 1-based byte offset and byte length of each hyphen-separated UUID group.
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))

# Prepended to ids stored as raw text, so they are always longer than a packed UUID.
_RAW_TEXT_PREFIX = bytes(17)


def pack_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Encode UUID strings in ``columns`` as order-preserving binary, skipping missing columns."""
    string_cols = _get_columns_of_type(df, columns, "string")
    return df.withColumns(
        {name: to_binary(replace(name, lit("-"))) for name in string_cols}
    )


def unpack_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Decode packed ids in ``columns`` back to strings, skipping missing columns."""
    binary_cols = _get_columns_of_type(df, columns, "binary")
    return df.withColumns({name: _format_uuid(col(name)) for name in binary_cols})


def get_string_id_columns(df: DataFrame) -> list[str]:
    """Return the names of the string-typed id columns in ``df``."""
    return _get_columns_of_type(df, ID_COLUMNS, "string")


def pack_raw_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `pack_ids`, but also accept malformed ids and preserve them byte for byte."""

    def encode_id(text: Column) -> Column:
        raw_bytes = concat(lit(_RAW_TEXT_PREFIX), text.cast("binary"))
        return when(is_uuid_v4(text), unhex(replace(text, lit("-")))).otherwise(
            raw_bytes
        )

    return df.withColumns({name: encode_id(col(name)) for name in columns})


def unpack_raw_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode ids encoded by `pack_raw_ids`."""

    def decode_id(packed: Column) -> Column:
        raw_text = substr(packed, lit(len(_RAW_TEXT_PREFIX) + 1)).cast("string")
        return when(
            F.length(packed) < len(_RAW_TEXT_PREFIX), _format_uuid(packed)
        ).otherwise(raw_text)

    return df.withColumns({name: decode_id(col(name)) for name in columns})


def with_packed_ids(*extra_id_columns: str) -> Callable[[Operator], Operator]:
    """Decorate an operator to pack the ids in its input and unpack them in its output.

    The operator's first argument must be a DataFrame of validated rows. ``extra_id_columns`` lists
    the output columns to unpack in addition to `ID_COLUMNS`.
    """

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
            return unpack_ids(
                operator(pack_ids(df), *args, **kwargs), ID_COLUMNS + extra_id_columns
            )

        return wrapper

    return decorator


def _get_columns_of_type(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> list[str]:
    return [name for name, dtype in df.dtypes if name in columns and dtype == data_type]


def _format_uuid(packed: Column) -> Column:
    groups = [
        F.hex(packed.substr(start, length)) for start, length in _UUID_BYTE_GROUPS
    ]
    return when(packed.isNotNull(), lower(concat_ws("-", *groups)))
