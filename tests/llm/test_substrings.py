"""Tests for window anchors and for substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from framewise.llm.arrays import mix
from framewise.llm.recompression import window_anchors
from framewise.llm.substrings import dedup_substrings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose


def brute_force_dedup_substrings(
    rows: list[tuple[int, str]], width: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed = text.encode().split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed.update(range(start, start + width) if window in seen else ())
            seen.add(window)
        deduped = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped.decode()))
    return result


def compute_anchors(tokens: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.array(tokens, np.uint64)
    return window_anchors(mix(tokens + 1), (tokens % 7 + 2).astype(np.int64), width)


TOKEN_SEQUENCES = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=25), min_size=1, max_size=4
)


@settings(max_examples=300, deadline=None)
@given(
    TOKEN_SEQUENCES,
    st.lists(st.integers(0, 3), min_size=1, max_size=30),
    st.sampled_from([1, 2, 7, 20]),
)
@example([[0, 2, 0, 0, 0, 2, 0, 0, 0]], [0, 0, 0, 0], 20)
def test_equal_windows_map_to_distinct_occurrences_of_same_symbol(
    segments, order, width
):
    tokens = [token for n in order for token in segments[n % len(segments)]] + [
        9
    ] * width
    symbol_by_window = {}
    # Simulate a second task that receives only a suffix of the same text.
    for text in (tokens, tokens[(len(tokens) - width) // 3 :]):
        seen = set()
        for start, (symbol, occurrence) in enumerate(
            zip(*compute_anchors(text, width))
        ):
            window = tuple(text[start : start + width])
            assert (
                symbol_by_window.setdefault(window, symbol) == symbol
                and (window, occurrence) not in seen
            )
            seen.add((window, occurrence))


def test_adjacent_windows_share_anchors_with_mostly_unique_symbols():
    tokens = random.Random(0).choices(range(500), k=20_000)
    symbols, occurrences = compute_anchors(tokens, 20)
    assert len(set(occurrences)) < len(tokens) / 4
    assert len(set(symbols)) > 0.98 * len(set(occurrences))


@pytest.mark.parametrize("width", [3, 20])
def test_dedup_substrings_matches_brute_force(spark, width):
    rng = random.Random(width)
    shared = [prose(n, n) for n in (19, 20, 21, 55)] + [
        "no " * 19,
        "no " * 45,
        "tick tock " * 17,
    ]
    passages = [*shared, *(prose(rng.randint(1, 30), ("own", n)) for n in range(300))]
    texts = [
        " \t\n".join(rng.choices(shared, k=2) + rng.choices(passages, k=2))
        for _ in range(80)
    ]
    texts += [
        " ".join(rng.choices("01", k=3000)),
        prose(150_000, "long") + " " + shared[3],
    ]
    texts += ["", "a b\x0bc", texts[0]]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = dedup_substrings(documents(spark, rows).repartition(3), width)
    assert_rows_equal(result.drop("removed"), brute_force_dedup_substrings(rows, width))


def test_handles_edge_case_rows_and_reports_removed_spans(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b a b"),
        (2, None),
        (3, "a b x b c"),
        (4, "b c"),
    ]
    result = dedup_substrings(documents(spark, rows), width=2)
    assert_rows_equal(
        result.select("doc_id", "n_words", "text", "removed.start", "removed.stop"),
        [
            *[(1, 3, "a b c", [], [])] * 2,
            (None, 4, "a b a b", [], []),
            (2, 0, "", [], []),
            (3, 5, "x", [0, 3], [2, 5]),
            (4, 2, "", [0], [2]),
        ],
    )
