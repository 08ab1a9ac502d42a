"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic benchmarks."""

import math
from collections import Counter

import numpy as np
import pytest

from framewise.llm import queries
from framewise.llm.bm25 import K1, B, Bm25Index
from framewise.llm.decontamination import LeakRule, find_leaks, split_answers
from framewise.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.building import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose, with_conflicting_columns


def items(spark, rows):
    return split_answers(
        with_conflicting_columns(frame(spark, rows, CORPUS_SCHEMAS["benchmark"]))
    )


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.15, 1), (0.35, 4), (0.65, 64)]
)
def test_search_matches_exhaustive_scoring(threshold, block_size):
    rng = np.random.default_rng(block_size)
    entries = [rng.zipf(1.2, rng.integers(3, 40)) % 400 for _ in range(150)]
    passages = [rng.zipf(1.2, 80) % 500 for _ in range(60)] + entries[:20]
    mean_length = np.mean(list(map(len, entries)))
    doc_freq = Counter(t for e in entries for t in set(e))
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        idf = {
            t: math.log(1 + (150 - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in entry
        }
        weights = {
            t: idf[t] * tf * (K1 + 1) / (tf + length_norm)
            for t, tf in Counter(entry).items()
        }
        for query, passage in enumerate(passages):
            score = sum(weights.get(term, 0) for term in set(passage)) / sum(
                weights.values()
            )
            expected |= {(query, entry_id): score} if score >= threshold else {}

    def flatten(token_lists):
        return np.repeat(
            range(len(token_lists)), list(map(len, token_lists))
        ), np.concatenate(token_lists).astype("u8")

    index, (query, words) = Bm25Index(*flatten(entries), block_size), flatten(passages)
    terms = index.terms(words)
    batches = index.search(query[terms >= 0], terms[terms >= 0], threshold)
    matches = [match for batch in batches for match in zip(*batch)]
    assert len(matches) == len(expected) >= 20
    assert {match[:2]: match[2] for match in matches} == pytest.approx(expected)


def test_verifies_question_and_answer_overlap_for_any_shard_count(spark):
    question = prose(24, "q")
    answer = prose(6, "a")
    essay = prose(300, "essay")
    benchmark = [(1, f"{question}?\nAnswer: {answer}"), (2, essay)]
    benchmark = items(spark, benchmark + [(n, prose(20, n)) for n in range(3, 30)])
    words = question.split()
    docs = [
        (1, f"{prose(50_000, 'long')} {question}? {answer}."),
        (
            2,
            f"“{question.replace('é', 'É').replace('a', 'A').replace(' ', ' — ')}” {answer}",
        ),
        (3, f"{' '.join(words[:10])} changed {' '.join(words[11:])} {answer}"),
        (4, f"{question}? Nobody knows."),
        (5, " ".join(sorted(f"{question} {answer}".split()))),
        (6, f"{prose(37, 'before')} {essay}"),
        (7, " ".join(essay.split()[:70])),
        (
            8,
            " ".join("changed" if n % 8 == 7 else word for n, word in enumerate(words)),
        ),
    ]
    docs = documents(spark, docs)
    expected = [
        (1, 1, 1.0, 1.0, 50_000, 50_030),
        (2, 1, 1.0, 1.0, 0, 30),
        (3, 1, 23 / 24, 1.0, 0, 30),
        (4, 1, 1.0, 0.0, 0, 24),
        (6, 2, 1.0, None, 37, 337),
        (7, 2, 70 / 300, None, 0, 70),
    ]
    assert_rows_equal(find_leaks(docs, benchmark).drop("score"), expected)
    relaxed_leaks = find_leaks(
        docs, benchmark, LeakRule(min_answer_overlap=0), shard_bytes=3000
    )
    assert_rows_equal(
        relaxed_leaks.drop("score"), [*expected, (8, 1, 21 / 24, 0.0, 0, 23)]
    )


def test_detects_8gram_overlap_at_any_position(spark):
    essay = prose(300, "essay").split()
    question = prose(30, "q")
    answer = prose(30, "a")
    benchmark = [(1, " ".join(essay)), (2, f"{question} Answer: {answer}")]
    benchmark.append((3, " ".join([prose(40, "other"), *essay[:8]])))
    docs = [
        (n, " ".join([prose(n, n), *essay[n : n + 8], prose(n % 3 * 50, -n)]))
        for n in range(293)
    ]
    docs.append(
        (300, " ".join([*question.split()[-4:], "Answer:", *answer.split()[:3]]))
    )
    # A seven-word overlap is too short, even if the next document continues the sequence.
    docs += [(400 + n, " ".join(essay[n : n + 7])) for n in range(0, 70, 7)]
    leaks = find_leaks(documents(spark, docs), items(spark, benchmark))
    expected = [*((n, 1, n) for n in range(293)), (0, 3, 0), (300, 2, 0)]
    assert_rows_equal(leaks.select("doc_id", "item_id", "start"), expected)
    low_threshold_leaks = find_leaks(
        documents(spark, docs), items(spark, benchmark), LeakRule(min_score=0.01)
    )
    short_doc_filter = "doc_id IN (0, 3, 30, 300)"
    assert_rows_equal(
        leaks.filter(short_doc_filter),
        list(map(tuple, low_threshold_leaks.filter(short_doc_filter).collect())),
    )


def test_finds_item_at_every_offset_and_handles_edge_case_rows(spark):
    item = prose(64, "item")
    null_id_text = prose(4, "unnumbered")
    benchmark = [
        (1, item),
        (1, item),
        (None, null_id_text),
        (2, None),
        (3, ""),
        (4, "Yes it is"),
    ]
    docs = [(n, f"{prose(n, n)} {item} {prose(n % 3 * 50, -n)}") for n in range(130)]
    docs += [docs[0], (None, null_id_text), (200, None), (201, ""), (202, "Yes it is")]
    leaks = find_leaks(
        documents(spark, docs), items(spark, benchmark), LeakRule(min_score=0.99)
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id"), [*((n, 1) for n in range(130)), (None, None)]
    )
    assert find_leaks(documents(spark, docs), items(spark, [])).isEmpty()


def test_flags_only_sample_documents_containing_benchmark_items(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    benchmark = read_corpus_table(spark, sample_dir, "benchmark").collect()
    expected = []
    for doc_id, text, *_ in read_corpus_table(spark, sample_dir, "documents").collect():
        text = " ".join(text.split())
        leaked_ids = sorted(
            item_id for item_id, item in benchmark if " ".join(item.split()) in text
        )
        expected.append((doc_id, bool(leaked_ids), leaked_ids))
    assert any(row[1] for row in expected)
    assert_rows_equal(
        queries.benchmark_decontamination(spark, sample_dir).drop("score"), expected
    )
