"""Column expressions for parsing CSV log fields and formatting report scores."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    substring_index,
    when,
)

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def split_leading_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into an array starting with its first ``num_fields`` fields, still quoted.

    Commas inside a properly quoted field are not delimiters. Any other quote is treated as literal.
    """
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, ",", num_fields + 1)
    )


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits, returning null for other input or on overflow.

    Stricter than a plain cast, which also accepts surrounding whitespace.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def format_decimal(score: Column) -> Column:
    """Format a score with just enough digits to round-trip, without scientific notation."""
    text = score.cast("string")
    digits = regexp_replace(substring_index(text, "E-", 1), r"\.0\z|\.", "")
    zeros = repeat(lit("0"), substring_index(text, "E-", -1).try_cast("int") - 1)
    return when(text.contains("E-"), concat(lit("0."), zeros, digits)).otherwise(text)
