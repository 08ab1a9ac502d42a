"""Tests for SimHash fingerprints, the Gray-order index and grouping against brute force."""

import random

import numpy as np
import pytest
import xxhash

from framewise.llm.gray_index import GrayIndex, gray_ranks
from framewise.llm.simhash import group_fingerprints, group_near_duplicates
from tests.building import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, brute_force_components, prose


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(*shingles: str) -> int:
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << i
            for i in range(64)
            if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)
        )
    )


def make_near_duplicate_fingerprints(n: int) -> list[int]:
    """Generate fingerprints by flipping up to four bits of an earlier one, or at random."""
    rng = random.Random(n)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(
            rng.choice(fingerprints[-20:]) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return fingerprints[:n]


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_ranks(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize(("n", "limit"), [(1, 2), (5, 0), (1001, 2), (1001, 5)])
def test_index_returns_exactly_the_pairs_within_hamming_distance(n, limit):
    codes = np.array(make_near_duplicate_fingerprints(n), np.uint64)
    codes = codes[np.argsort(gray_ranks(codes))]
    for indexed in (codes, codes[:3]):
        pairs = [
            pair
            for batch in GrayIndex(indexed).search(codes, limit)
            for pair in zip(*batch)
        ]
        within_limit = np.bitwise_count(codes[:, None] ^ indexed) <= limit
        assert sorted(pairs) == list(zip(*np.nonzero(within_limit)))


def test_groups_span_multiple_blocks(spark):
    codes = make_near_duplicate_fingerprints(700)
    random.Random(0).shuffle(codes)
    roots = brute_force_components(
        range(700), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2
    )
    fingerprints_df = frame(
        spark, enumerate(map(signed, codes)), "doc_id long, fingerprint long"
    )
    assert_rows_equal(
        group_fingerprints(fingerprints_df, block_size=50).drop("fingerprint"),
        roots.items(),
    )


def test_fingerprints_and_groups_match_reference_for_edge_case_rows(spark):
    tokens = prose(20_000, "long").split()
    tied_fingerprint = reference_simhash("Éa b c", "b c d")
    expected = [
        (5, "ÉA b\tC\r\nd ", tied_fingerprint, 5),
        (5, "ÉA b\tC\r\nd ", tied_fingerprint, 5),
        (6, "Éa b c d", tied_fingerprint, 5),
        (None, "Éa b c d", tied_fingerprint, None),
        (7, "two\x0bWords", reference_simhash("two words"), 7),
        (8, "x x x x y", reference_simhash("x x x", "x x x y"), 8),
        (9, "z z z z y", reference_simhash("z z z"), 9),
        (
            10,
            " ".join(tokens),
            reference_simhash(*map(" ".join, zip(tokens, tokens[1:], tokens[2:]))),
            10,
        ),
        (-1, None, 0, -1),
        (11, " \n", 0, -1),
    ]
    result = group_near_duplicates(documents(spark, [row[:2] for row in expected]))
    assert_rows_equal(result, [(doc_id, *rest) for doc_id, _, *rest in expected])
