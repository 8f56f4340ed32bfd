"""Delimited-text rules of the feeds, as Spark column expressions.

Fields are separated by ``|``; a field may be quoted with ``"`` (``""`` inside is one
quote and ``|`` inside is literal).  Empty, ``NULL`` and ``null`` fields are NULL; any
other text keeps its blanks and case.  Conversion to a column type ignores outer
blanks; a non-NULL field that does not convert marks the line as a reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import BIGINT, DATE, DOUBLE, Feed

# One field after a separator: a quoted field that ends at a separator or the line end,
# or else any run of characters other than the separator.  The line gets a leading
# separator so that every field, the first included, follows one.  Nothing is matched twice,
# so a field may be of any length.
FIELD_PATTERN = r'\|("[^"]*+(?:""[^"]*+)*+"(?=\||$)|[^|]*+)'
QUOTED_FIELD = r'^"[^"]*+(?:""[^"]*+)*+"$'
# Text accepted as a number: optional sign, digits with an optional fraction.
INTEGER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
NULL_TOKENS = ("", "NULL", "null")
DATE_FORMAT = "yyyy-MM-dd"


def _field_value(raw: Column) -> Column:
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    unquoted = F.when(raw.rlike(QUOTED_FIELD), F.regexp_replace(inner, '""', '"')).otherwise(raw)
    return F.when(~unquoted.isin(*NULL_TOKENS), unquoted)


def split_fields(line: Column | str) -> Column:
    """The line's field values in order, quotes removed, NULL tokens as NULL."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit("|"), c), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _field_value)


def convert(raw: Column, typ: str) -> Column:
    """A field's text converted to `typ`, NULL when it does not convert."""
    text = F.trim(raw)
    if typ == BIGINT:
        number = F.round(text.try_cast("decimal(38,18)"), 0)
        return F.when(text.rlike(INTEGER_TEXT), number.try_cast("bigint"))
    if typ == DOUBLE:
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    if typ == DATE:
        return F.try_to_date(text, DATE_FORMAT)
    return raw


def typed_columns(fields: Column, feed: Feed) -> list[tuple[str, Column, Column, Column]]:
    """Per feed column: (name, typed value, raw text, conversion failed)."""
    out = []
    for i, (name, typ) in enumerate(feed.columns):
        raw = F.get(fields, i)
        value = convert(raw, typ)
        failed = raw.isNotNull() & value.isNull() if typ not in ("string",) else F.lit(False)
        out.append((name, value, raw, failed))
    return out
