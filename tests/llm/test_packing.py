"""Tests for best-fit packing: hand-computed placements and packing each token exactly once."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from framewise.llm.packing import (
    pack_best_fit,
    pack_documents,
    sequence_costs,
    word_count,
)
from tests.building import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents

# The cost per token is lowest for sequence length 10 and highest for length 4.
COSTS = {4: 6.0, 10: 11.0, 20: 25.0}


def test_selects_best_fit_bin_across_capacities():
    # 14 needs a bin of 20 (6 free); 7 opens a bin of 10 (3 free), which 3 then fills exactly.
    assert pack_best_fit([14, 7, 3, 2], COSTS) == [
        (0, 20, 0),
        (1, 10, 0),
        (1, 10, 7),
        (0, 20, 14),
    ]


def test_bin_opens_at_cheapest_capacity_and_shrinks_to_fit():
    assert pack_best_fit([4, 4, 3], COSTS) == [(0, 10, 0), (0, 10, 4), (1, 4, 0)]


def test_packs_each_token_once_with_low_padding(spark):
    rng = random.Random(0)
    rows = [(n, int(rng.lognormvariate(5, 1.3)) + 1) for n in range(2000)] + [
        (7000, 33)
    ] * 1001
    docs = frame(spark, rows, "doc_id long, size int")
    costs = sequence_costs([256, 512, 1024], attention_parity=2000)
    pieces = pack_documents(docs, col("size"), costs, shard_pieces=800).collect()

    sequences = defaultdict(list)
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.n_tokens for previous in sequences[piece.sequence_id]
        )
        assert piece.start == 1024 * piece.piece
        sequences[piece.sequence_id].append(piece)
        token_counts[piece.doc_id] += piece.n_tokens
    assert token_counts == dict(rows) | {7000: 33 * 1001}
    assert len(pieces) == sum(-(-size // 1024) for _, size in rows)
    for sequence in sequences.values():
        used_tokens = sum(piece.n_tokens for piece in sequence)
        assert {piece.capacity for piece in sequence} == {
            min(c for c in costs if c >= used_tokens)
        }
    assert token_counts.total() > 0.98 * sum(
        sequence[0].capacity for sequence in sequences.values()
    )
    assert_rows_equal(
        pack_documents(docs.repartition(5), col("size"), costs, 800), pieces
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "a b c"),
        (3, "a b\tc"),
        (3, "a b\tc"),
        (4, "w " * 40),
    ]
    assert_rows_equal(
        pack_documents(documents(spark, rows), word_count("text"), COSTS),
        [
            (1, 0, 0, 0, None, None, None),
            (2, 0, 0, 0, None, None, None),
            (4, 0, 0, 20, 0, 20, 0),
            (4, 1, 20, 20, 1, 20, 0),
            (3, 0, 0, 3, 2, 10, 0),
            (3, 0, 0, 3, 2, 10, 3),
            (None, 0, 0, 3, 2, 10, 6),
        ],
    )


def test_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError, match="sequence length"):
        pack_documents(documents(spark, []), word_count("text"), {})
