"""CSV record parsing on Spark columns.

A record is split into fields with one Java regular expression, evaluated in
the JVM: each field is either a double-quoted string (quotes doubled inside,
commas and newlines allowed) or a run of non-comma characters. A comma is put
in front of the record so every field match starts with one; this keeps empty
fields (``a,,b`` has three) and a trailing empty field (``a,`` has two).
The pattern is written with possessive loops and no per-character
alternation, so kilobyte-long quoted fields do not deepen the regex stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def raw_fields(record: Column) -> Column:
    """Fields as written, quotes included: ``array<string>``."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner ones."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"\z', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def fields(record: Column) -> Column:
    """Field values of a CSV record (unquoted): ``array<string>``."""
    return F.transform(raw_fields(record), unquote)


def numeric_or_empty(value: Column) -> Column:
    """True for an empty value, NaN, or a decimal number."""
    return (value == F.lit("")) | (F.lower(value) == F.lit("nan")) | value.rlike(DECIMAL_PATTERN)
