"""Text expressions: CSV record splitting, wildcards and number patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match, each preceded by a comma (a comma is prepended to
# the record): either an RFC 4180 quoted field, where a doubled quote stands
# for one quote and commas and line breaks are data, or a run of non-commas.
# Possessive quantifiers keep the regex engine from recursing, however many
# quotes a field holds.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# One CSV record per match, whatever line break ends it; line breaks within
# quotes are data. The end of the text gives one more, empty match.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
CSV_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|\z)"

# A bare integer with no sign and no leading zero.
PLAIN_INTEGER = r"^(0|[1-9][0-9]*)$"
# A plain decimal number: digits with an optional fraction, no sign, no
# exponent and no leading zero.
PLAIN_DECIMAL = r"^(0|[1-9][0-9]*)(\.[0-9]+)?$"
# An optionally signed integer; leading zeros allowed.
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
# A decimal or exponent-form number with an optional sign.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def unquote_field(field: Column) -> Column:
    """Strip the outer quotes of a quoted CSV field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record as an array of text, unquoted.

    Quoted commas and line breaks stay inside their field; an empty record is
    one empty field. The array length is the record's field count.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), 1)
    return F.transform(raw, unquote_field)


def column_name(name: Column) -> Column:
    """A crawled column name: the header name trimmed and lowercased."""
    return F.lower(F.trim(name))


def underscored(name: str) -> str:
    """The output form of a crawled name: inner spaces become underscores."""
    return name.replace(" ", "_")


def wildcard_like(pattern: str) -> str:
    """A LIKE pattern where only ``*`` is special (any run of characters)."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def matches_wildcard(value: Column, pattern: str) -> Column:
    """Whole-value, case-sensitive wildcard match, for filters; null gives null."""
    return value.like(wildcard_like(pattern)) if "*" in pattern else value == F.lit(pattern)


def parse_text(value: Column, data_type: str, trim: bool = True) -> Column:
    """Parse text as ``data_type``; text that is not a value of it gives null.

    Integers take an optional sign and digits (leading zeros allowed) and
    must fit the type; doubles also take fractions and exponents; booleans
    take ``true`` or ``false`` in any case. Strings pass through unchanged.
    """
    t = data_type.lower()
    if t in ("string", "varchar"):
        return value
    text = F.trim(value) if trim else value
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        spark_type = {"long": "bigint", "integer": "int"}.get(t, t)
        return F.when(text.rlike(SIGNED_INTEGER), text.try_cast(spark_type))
    if t in ("double", "float"):
        return F.when(text.rlike(NUMBER_TEXT), text.try_cast(t))
    if t == "boolean":
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == F.lit("true"))
    return text.try_cast(t)
