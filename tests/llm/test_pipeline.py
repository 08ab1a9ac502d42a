"""Tests for the corpus pipeline on a synthetic corpus that exercises every filtering stage."""

import pytest

import corpus_pipeline
from framewise.llm.tables import CORPUS_SCHEMAS
from framewise.sources.scratch import stage
from tests.building import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpus import prose, with_conflicting_columns


def text(n_words: int, seed: object) -> str:
    return prose(n_words, seed, letters="aeiklmnpstu")


BANNER = text(12, "banner")
ITEM = text(25, "item")
CLEAN_TEXTS = {n: text(150, n) for n in range(6)}
TEXTS = CLEAN_TEXTS | {
    10: "12345 67890",
    11: None,
    12: "",
    20: f"{BANNER}\n{text(50, 20)}",
    21: f"{text(60, 21)}\n{BANNER}!",
    22: CLEAN_TEXTS[0],
    30: CLEAN_TEXTS[1].upper(),
    40: f"{text(70, 40)} {ITEM} {text(30, 41)}",
    50: text(10_000, "long"),
}


def documents(spark, rows):
    rows = [
        (n, body, None if n == 2 else "xa", None, body and len(body) or None)
        for n, body in rows
    ]
    return frame(spark, rows, CORPUS_SCHEMAS["documents"])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS.items()).write.parquet(f"{path}/documents.parquet")
    frame(spark, [(1, ITEM)], CORPUS_SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_packs_all_tokens_of_retained_documents(spark, folder):
    token_counts = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("n_tokens")
    assert_rows_equal(
        token_counts,
        [*((n, 150) for n in CLEAN_TEXTS), (20, 62), (21, 60), (50, 10_000)],
    )


def test_drops_contaminated_document_after_line_dedup_removes_most_overlap(
    spark, tmp_path
):
    benchmark_item = "\n".join([text(9, "first"), text(40, "inner"), text(5, "last")])
    contaminated_rows = [
        (n, f"{text(70, n)} {benchmark_item} {text(70, -n)}") for n in (60, 61)
    ]
    documents(spark, [*CLEAN_TEXTS.items(), *contaminated_rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = frame(spark, [(1, benchmark_item)], CORPUS_SCHEMAS["benchmark"])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {*CLEAN_TEXTS}


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    rows = [*TEXTS.items(), (3, CLEAN_TEXTS[3]), (None, text(40, "no id"))]
    docs = with_conflicting_columns(documents(spark, rows))
    expected_ids = [n for n, _ in rows]
    removed_by_stage = [(10, 11, 12), (22,), (3, 30), (40,)]
    for (_, run_stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        result = stage(run_stage(spark, docs, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert result.dtypes == docs.dtypes
        assert_rows_equal(
            result.selectExpr("doc_id", "n_chars = length(text)"),
            [(n, True) for n in expected_ids],
        )
        docs = result
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    } == {*expected_ids}


@pytest.mark.parametrize(
    ("place", "kept"), list(enumerate([[], [1, 2], [1], [1, 2], [1, 2]]))
)
def test_stage_handles_missing_text_and_empty_input(spark, folder, place, kept):
    _, run_stage = corpus_pipeline.STAGES[place]
    result = run_stage(spark, documents(spark, [(1, None), (2, "")]), folder)
    assert sorted(row.doc_id for row in result.collect()) == kept
    assert run_stage(spark, documents(spark, []), folder).collect() == []
