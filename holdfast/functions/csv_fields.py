"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates stray quotes and accepts numbers such as ``+7`` or ``1e3``. Deciding
which lines to quarantine requires an exact grammar for a valid line instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from holdfast.functions.dates import TIMESTAMP_PATTERN
from holdfast.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching time linear and stack depth constant on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_VALUE_PATTERNS = {
    BIGINT: r"-?[0-9]{1,18}",
    DOUBLE: r"-?[0-9]{1,18}(?:\.[0-9]++)?",
    TIMESTAMP: TIMESTAMP_PATTERN,
}


def matches_field_types(line: Column, dtypes: Sequence[DataType]) -> Column:
    """Check that the line has one well-formed field per type, each either empty or in that type's format."""
    patterns = [
        (
            _FIELD_PATTERN
            if dtype == STRING
            else '(?:{0}|"{0}"|""|)'.format(_VALUE_PATTERNS[dtype])
        )
        for dtype in dtypes
    ]
    return line.rlike(rf"\A{','.join(patterns)}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line's last field has an unclosed quote. Quotes inside unquoted fields are ignored."""
    open_field = r'"[^"]*+(?:""[^"]*+)*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{open_field}"[^,]*+|[^",][^,]*+|),)*+{open_field}\z'
    )


def split_line(line: Column) -> Column:
    """Split the line into fields, preserving their quotes. Return null if a quote is stray or unclosed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Return the field's unquoted, unescaped text, or null if it is empty."""
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    text = F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(~field.isin("", '""'), text)


def parse_field(field: Column, dtype: DataType) -> Column:
    """Parse a field from a line that passed ``matches_field_types``. Return null if empty or an invalid timestamp."""
    if dtype == STRING:
        return field_text(field)
    return F.nullif(F.btrim(field, F.lit('"')), F.lit("")).try_cast(dtype)


def try_parse_value(text: Column, dtype: DataType) -> Column:
    """Parse unvalidated text as the given numeric or timestamp type, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_VALUE_PATTERNS[dtype]}\z"), text.try_cast(dtype))
