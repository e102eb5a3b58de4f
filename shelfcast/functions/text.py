"""Strict parsing of raw input text.

Spark's casts and CSV reader are permissive: they trim, accept partial dates and repair quotes.
These parsers return null unless the format matches exactly, so malformed input can be reported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A CSV field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def prevent_pushdown(parsed: Column) -> Column:
    """Block predicate pushdown so that `parsed` is evaluated only once per row.

    Spark otherwise pushes filters below the projection, duplicating the entire parsing expression
    for each reference. Filters on a generator's output cannot be pushed below it.
    """
    return F.explode(F.array(parsed))


def is_integer(text: Column) -> Column:
    """Check whether `text` consists of ASCII digits with an optional leading minus sign."""
    return text.rlike(_INTEGER)


def is_decimal(text: Column) -> Column:
    """Check whether `text` is an integer optionally followed by a decimal point and digits."""
    return text.rlike(_DECIMAL)


def iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if the format or date is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, returning null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD},)++\z"), F.transform(fields, _unquote)
    )
