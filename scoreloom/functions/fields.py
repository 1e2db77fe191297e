"""Parse delimited lines into field arrays and format field arrays as lines.

Spark's CSV source requires one schema for all files. Each coded extract has its own header, so
lines are split into arrays instead, which lets a single scan read any number of schemas. Fields
never span lines, so the newline character is safe to use as an intermediate delimiter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    when,
)

# Strings that represent a missing value in extract files.
MISSING = ("", "NA", "NaN")

_BOUNDARY = "\n"
_FIELD_AND_SEPARATOR = r'\G((?:[^";]++|"[^"]*+")*+); *+'
_QUOTED_TEXT = r'"((?:[^"]++|"")*+)"'
_SHORT_DECIMAL = r"\A\d(?:\.\d++)?\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_MISSING_FIELD = r"(?<![^\n])(?:NA|NaN)(?![^\n])"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Split each semicolon-delimited ``line`` into ``fields``, or null if quotes are unbalanced.

    Within double quotes, semicolons are literal and a doubled quote is an escaped quote. Spaces
    after a delimiter are skipped. Nearly all lines contain only quoted fields with no embedded
    quotes; these use plain string replacement, which is several times faster than the regex path.
    """
    line = col("line")
    joined = col("_joined")
    inner = col("_inner")
    quote_count = octet_length(line) - octet_length(_replace(line, '"', ""))
    delimited = regexp_replace(line, _FIELD_AND_SEPARATOR, "$1" + _BOUNDARY)
    unquoted = _replace(regexp_replace(delimited, _QUOTED_TEXT, "$1"), '""', '"')
    text = when(joined.like('"%"') & ~inner.contains('"'), inner).when(
        quote_count % 2 == 0, unquoted
    )
    return (
        lines_df.withColumn(
            "_joined", _replace(_replace(line, '";"', _BOUNDARY), '"; "', _BOUNDARY)
        )
        .withColumn("_inner", joined.substr(lit(2), length(joined) - 2))
        .withColumn("_text", text)
        # The explode blocks predicate pushdown, which would inline the parsing into every filter.
        .select(
            *lines_df.columns, explode(array(split("_text", _BOUNDARY))).alias("fields")
        )
    )


def format_quoted_line(fields: Column, blank_missing: bool = False) -> Column:
    """Format fields as a fully quoted, semicolon-delimited line. Nulls become empty fields."""
    text = _replace(array_join(fields, _BOUNDARY, ""), '"', '""')
    if blank_missing:
        text = regexp_replace(text, _MISSING_FIELD, "")
    return concat(lit('"'), _replace(text, _BOUNDARY, '";"'), lit('"'))


def escape_csv_field(text: Column) -> Column:
    """Escape a string for a comma-delimited line, quoting it only when required."""
    quoted = concat(lit('"'), _replace(text, '"', '""'), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def text_or_null(field: Column) -> Column:
    """Return the field, or null if it is a missing-value marker."""
    return when(~field.isin(*MISSING), field)


def is_number(field: Column) -> Column:
    """Check whether the entire field is a finite decimal number.

    A plain cast would also accept surrounding whitespace, ``NaN``, ``Infinity`` and forms
    such as ``1d``.
    """
    is_finite = F.abs(field.try_cast("double")) < float("inf")
    return field.rlike(_SHORT_DECIMAL) | (field.rlike(_DECIMAL) & is_finite)


def number_or_null(field: Column) -> Column:
    """Cast the field to double, returning null if it is not a valid number."""
    return when(is_number(field), field.try_cast("double"))
