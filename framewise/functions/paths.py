"""Directory layout of a report tree.

A series directory is ``<query>/`` (flat layout, test 0) or ``<query>/test<id>/``. It contains one
``it<iteration>.csv`` report per iteration and the analysis output in ``result.csv/``.

Series keys are escaped so they always round-trip: a query name that is not a valid directory name
is URL-encoded and prefixed with ``%%``, and the minus sign of a negative test id becomes ``%2D``.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    replace,
    substr,
    try_url_decode,
    url_encode,
    when,
)

RESULT_FOLDER = "result.csv"
SUCCESS_MARKER = "_SUCCESS"

_ENCODED_PREFIX = "%%"
_ENCODED_MINUS = "%2D"

# Matches the path of a series file. The capture groups are the query directory, test id, result
# directory and iteration number; the last three are optional.
SERIES_FILE_PATTERN = (
    rf"\A([^/]+)/(?:test((?:{_ENCODED_MINUS})?[0-9]+)/)?({re.escape(RESULT_FOLDER)}/)?"
    r"(?:it([0-9]+)\.csv|[^/]+)\z"
)


def decode_query(dir_name: Column) -> Column:
    """Decode a query name from its directory name."""
    decoded = try_url_decode(substr(dir_name, lit(len(_ENCODED_PREFIX) + 1)))
    return when(dir_name.startswith(_ENCODED_PREFIX), decoded).otherwise(dir_name)


def decode_test(encoded_id: Column) -> Column:
    """Decode a path-encoded test id; null if it overflows a bigint."""
    return replace(encoded_id, lit(_ENCODED_MINUS), lit("-")).try_cast("bigint")


def _query_label() -> Column:
    needs_encoding = col("query_name").rlike(
        rf"[/\x00]|\A(\.{{0,2}}\z|{_ENCODED_PREFIX})"
    )
    encoded = concat(lit(_ENCODED_PREFIX), url_encode("query_name"))
    return when(needs_encoding, encoded).otherwise(col("query_name"))


def _test_label() -> Column:
    return concat(lit("test"), replace("test_id", lit("-"), lit(_ENCODED_MINUS)))


def _series_path(*parts: Column) -> Column:
    return concat_ws(
        "/", _query_label(), when(col("test_id") != 0, _test_label()), *parts
    )


def _report_name(iteration: Column | str = "iteration") -> Column:
    return concat(lit("it"), iteration, lit(".csv"))


def report_folder() -> Column:
    """Return the report output directory for a row's query and test."""
    return concat_ws("/", _query_label(), _test_label())


def report_path(iteration: Column | str = "iteration") -> Column:
    """Return the report output path for a row's query, test and iteration."""
    return concat_ws("/", report_folder(), _report_name(iteration))


def expected_report_path() -> Column:
    """Return the report lookup path: like `report_path`, but with the flat layout for test 0."""
    return _series_path(_report_name())


def result_path() -> Column:
    """Return the result path for a row's series. The file is named after the query."""
    return _series_path(lit(RESULT_FOLDER), concat(_query_label(), lit(".csv")))
