"""Expressions for parsing profiler run names and function names.

A run name such as ``2021_8_19_10_5_SUITE_Q2_IT6_TEST1_w8_zip`` contains the date and time, three
tokens (query, planned iteration count and test id), and trailing configuration tags.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    contains,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    substr,
    substring_index,
    when,
)

RUN_TOKENS = ("Q", "IT", "TEST")


def _extract_token_digits(run_name: Column | str, token: str) -> Column:
    return nullif(regexp_extract(run_name, f"_{token}([0-9]+)", 1), lit(""))


def parse_query_name(run_name: Column | str) -> Column:
    """Extract the query name, keeping leading zeros (``q02``); null if the token is missing."""
    return concat(lit("q"), _extract_token_digits(run_name, "Q"))


def parse_test_id(run_name: Column | str) -> Column:
    """Extract the test id; null if the token is missing or overflows a bigint."""
    return _extract_token_digits(run_name, "TEST").try_cast("bigint")


def parse_planned_iterations(run_name: Column | str) -> Column:
    """Extract the planned iteration count; null if the token is missing or overflows an int."""
    return _extract_token_digits(run_name, "IT").try_cast("int")


def run_date(run_name: Column | str) -> Column:
    """Extract the run name's date prefix as a string; null if there is none."""
    return regexp_substr(run_name, lit("^[0-9]+_[0-9]+_[0-9]+"))


def parse_run_tags(run_name: Column | str) -> Column:
    """Extract the distinct tags that follow the last of the three tokens."""
    token_ends = [
        length(regexp_extract(run_name, f"(?s)^.*?_{token}[0-9]+", 0))
        for token in RUN_TOKENS
    ]
    tags = split(substr(run_name, greatest(*token_ends) + 1), "_")
    return array_distinct(array_remove(tags, ""))


def normalize_generated_name(function_col: str) -> Column:
    """Strip the counters and addresses that the JVM adds to names of runtime-generated code."""
    name = col(function_col)
    normalized = regexp_replace(name, r"/0x[0-9a-fA-F]+|\$[0-9]+", "")
    return when(name.contains("$") | name.contains("/0x"), normalized).otherwise(name)


def owner(function_col: Column | str) -> Column:
    """Return the package and class before ``::``, or ``[other]`` for an unqualified name."""
    has_owner = contains(function_col, lit("::"))
    return when(has_owner, substring_index(function_col, "::", 1)).otherwise("[other]")
