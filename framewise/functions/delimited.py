r"""Parsing and serialization for the delimited text format of reports and results.

Lines end in LF or CRLF, and blank lines are skipped. Fields are delimited by ``|||``, matched left
to right. A double-quoted field may contain pipes, with ``\"`` escaping a quote and ``\\`` a
backslash. Whitespace is not trimmed, and empty fields are null. Multiline fields are unsupported,
so line breaks in names are escaped. A quoted empty field is null in reports, but an empty name in
results.

Spark's CSV source applies one schema by position to every file in a read. These expressions let a
single scan resolve each file's columns from its own header.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    contains,
    get,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

DELIMITER = "|||"
EMPTY_TEXT = '""'
INTEGER = "-?[0-9]+"
NUMBER = rf"NaN|{INTEGER}(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

_SEPARATOR = re.escape(DELIMITER)
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_FIELD = rf"(?s)\G{_SEPARATOR}({_QUOTED}|.*?)(?={_SEPARATOR}|\z)"
_LINE_BREAK_ESCAPES = {"\n": r"\u000a", "\r": r"\u000d"}


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire text."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def split_lines(text: Column | str) -> Column:
    """Split text into non-blank lines, without line terminators."""
    # Check for CR first: a single-byte search is much faster than a replace with no matches.
    normalized = when(contains(text, lit("\r")), replace(text, lit("\r\n"), lit("\n")))
    lines = split(coalesce(normalized, text), "\n")
    return F.filter(lines, lambda line: ltrim(line) != "")


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    for line_break, escape in _LINE_BREAK_ESCAPES.items():
        escape_pattern = rf"(?<!\\)((?:\\\\)*+){re.escape(escape)}"
        content = regexp_replace(content, escape_pattern, f"$1{line_break}")
    content = regexp_replace(content, r'\\(["\\])', "$1")
    return when(matches_fully(field, _QUOTED), content).otherwise(field)


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes and escapes."""
    return regexp_extract_all(concat(lit(DELIMITER), line), lit(_FIELD), 1)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with '' for empty ones. Unmatched quotes are literal."""
    # Split on LF because Spark recompiles longer patterns for every row. Lines never contain LF.
    fast_split = split(replace(line, lit(DELIMITER), lit("\n")), "\n")
    return when(
        line.contains('"'), transform(split_raw_fields(line), _unquote)
    ).otherwise(fast_split)


def field_at(fields: Column | str, index: Column | str) -> Column:
    """Return the field at a 0-based index, or null if it is empty or out of bounds."""
    field = get(fields, index)
    return when(field != "", field)


def index_of(header: Column | str, name: str) -> Column:
    """Return the 0-based index of a column name in a header, or -1 if not found."""
    return (array_position(header, name) - 1).cast("int")


def text_field(text: Column) -> Column:
    """Serialize text as a field, quoting and escaping it where needed to parse unambiguously."""
    escaped = regexp_replace(text, r'(["\\])', r"\\$1")
    for line_break, escape in _LINE_BREAK_ESCAPES.items():
        escaped = replace(escaped, lit(line_break), lit(escape))
    has_special_chars = reduce(or_, map(text.contains, '|"\\\r\n'))
    needs_quotes = has_special_chars | text.startswith(" ") | text.endswith(" ")
    quoted = concat(lit('"'), escaped, lit('"'))
    return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))


def number_field(number: Column, null: str = "") -> Column:
    """Serialize a number as a field that round-trips exactly."""
    return coalesce(number.cast("string"), lit(null))


def join_fields(*fields: Column) -> Column:
    """Join fields, or arrays of fields, into a delimited line."""
    return concat_ws(DELIMITER, *fields)
