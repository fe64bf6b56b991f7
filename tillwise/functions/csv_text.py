"""Strict parsing of CSV text whose column order is only known per row.

``from_csv`` requires one schema for all rows and is too permissive: it pads short records and
accepts ``1e3`` as a price. These expressions return null for anything but the expected format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_VALUES = ("", "NaN")

# Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0)?\z"
_PRICE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]{1,3})?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def split_fields(line: Column) -> Column:
    """Split ``line`` into unquoted fields. An empty line yields a single empty field."""
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    plain = F.split(line, ",", -1)
    return F.when(line.contains('"'), F.transform(quoted, _unquote)).otherwise(plain)


def null_if_missing(field: Column) -> Column:
    """Return ``field``, or null if it is one of ``NULL_VALUES``."""
    return F.when(~field.isin(*NULL_VALUES), field)


def parse_integer(text: Column) -> Column:
    """Parse an integer with an optional minus sign and an optional spreadsheet-style ``.0``."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("long")
    )


def parse_price(text: Column) -> Column:
    """Parse a price with an optional minus sign and at most three decimal places."""
    return F.when(text.rlike(_PRICE_PATTERN), text.try_cast("decimal(12,3)"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
