"""Tests for the built-in corpus queries against reference SQL and on empty tables."""

import pytest

from framewise.llm import queries
from framewise.llm.tables import CORPUS_SCHEMAS
from framewise.plain_sql import load_plain_sql
from tests.building import frame
from tests.comparing import assert_tables_equal, run_sql

ALL = [
    queries.line_dedup,
    queries.substring_dedup,
    queries.quality_classifier,
    queries.best_fit_packing,
    queries.html_extraction,
    queries.benchmark_decontamination,
    queries.exact_top_k_search,
    queries.simhash_near_dedup,
    queries.language_id,
    queries.warc_archive,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in CORPUS_SCHEMAS.items():
        frame(spark, [], schema).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", [query for query in ALL if load_plain_sql(query)])
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(load_plain_sql(query), data_dir, CORPUS_SCHEMAS)
    assert len(expected) > 0
    assert_tables_equal(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", ALL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
