"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import random
import re
import string
from collections import Counter

import xxhash

from framewise.llm.lines import LineMatchConfig, _minhash_signatures, dedup_lines
from tests.building import frame
from tests.comparing import assert_rows_equal, recorded_plans
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    brute_force_components,
    prose,
    words,
)


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def brute_force_dedup_lines(rows: list[tuple[int, str]]) -> list[tuple[int, str]]:
    lines = {
        (i, n): line for i, text in rows for n, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        key: shingles(line.strip()) for key, line in lines.items() if line.strip()
    }
    roots = brute_force_components(
        shingle_sets,
        lambda a, b: len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8,
    )
    deduped = {key: line for key, line in lines.items() if roots.get(key, key) == key}
    return [
        (i, "\n".join(line for (j, _), line in deduped.items() if j == i))
        for i, _ in rows
    ]


def replace_words(tokens: list[str], positions: range | list[int], seed: int) -> str:
    return " ".join(
        prose(1, (seed, i)) if i in positions else word for i, word in enumerate(tokens)
    )


def test_keeps_first_line_of_each_connected_component(scattered):
    rng = random.Random(1)
    chain_words = words(60, "chain")
    hub_words = words(40, "hub")
    # The ends of the chain match only transitively. Many hub variant pairs are near the threshold.
    chain = [replace_words(chain_words, range(n), 0) for n in range(0, 61, 3)]
    hub_variants = [
        replace_words(hub_words, rng.sample(range(40), rng.randint(1, 3)), n)
        for n in range(200)
    ]
    lines = (
        chain
        + hub_variants
        + [prose(9, n) for n in range(40)]
        + ["Home", "  Home\r", "", " "] * 5
    )
    rng.shuffle(lines)
    rows = [(100 - i, "\n".join(lines[i::30])) for i in range(30)]

    # With this many LSH bands no pair is missed, so any mismatch is in verification or union-find.
    with recorded_plans() as plans:
        result = dedup_lines(
            documents(scattered, rows), LineMatchConfig(bands=20, rows=2)
        )
        assert_rows_equal(
            result.select("document.doc_id", "document.text"),
            brute_force_dedup_lines(rows),
        )
    assert plans[scattered] and not re.search(
        "Python|Arrow|Cartesian", "".join(plans[scattered])
    )


def test_default_bands_find_pairs_just_above_threshold(spark):
    lines = ("-".join(words(8 + n % 40, n)) for n in range(600))
    pairs = [(line, line[: -((len(line) - 7) // 5)]) for line in lines]
    similarities = [len(shingles(b)) / len(shingles(a)) for a, b in pairs]
    assert 0.8 <= min(similarities) and max(similarities) < 0.83
    result = dedup_lines(documents(spark, enumerate(map("\n".join, pairs)))).collect()
    assert sum(row.n_removed for row in result) >= 0.98 * len(pairs)
    assert all(
        row.document.text.startswith(pairs[row.document.doc_id][0]) for row in result
    )


def test_default_bands_find_short_near_duplicates(spark):
    rng = random.Random(2)
    lengths = (12, 17, 22, 27, 32, 37, 40)
    n_pairs = 1000
    lines = ["".join(rng.choices(string.ascii_letters, k=n)) for n in lengths * n_pairs]
    pairs = [(line, line[: -((len(line) - 7) // 5)]) for line in lines]
    assert all(0.8 <= len(shingles(b)) / len(shingles(a)) < 0.82 for a, b in pairs)
    pairs.append(("Leave a comment", "Leave a comment:"))
    result = dedup_lines(documents(spark, enumerate(map("\n".join, pairs)))).collect()
    matches_by_length = Counter(
        len(row.document.text) for row in result if row.n_removed
    )
    assert all(matches_by_length[n] >= 0.98 * n_pairs for n in lengths), sorted(
        matches_by_length.items()
    )
    assert matches_by_length[len("Leave a comment")] == 1


def test_handles_edge_case_rows(spark):
    long_line = prose(30_000, "long") + "😀"
    repeated_lines = "\n".join(["again"] * 20_000)
    rows = [
        (1, "twice\n\ntwice\n"),
        (1, "twice\n\ntwice\n"),
        (None, "twice\ntwice"),
        (2, None),
        (3, ""),
        (4, "twice"),
        (5, long_line),
        (6, f"short\n{long_line}!"),
        (7, repeated_lines),
    ]
    result = dedup_lines(documents(spark, rows))
    assert result.select("document.*").columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
    ]
    assert_rows_equal(
        result.select("document.doc_id", "document.text", "n_lines", "n_removed"),
        [
            *[(1, "twice\n\n", 2, 1)] * 2,
            (None, "twice\ntwice", 2, 0),
            (2, None, 0, 0),
            (3, "", 0, 0),
            (4, "", 1, 1),
            (5, long_line, 1, 0),
            (6, "short", 2, 1),
            (7, "again", 20_000, 19_999),
        ],
    )


def test_shingle_hashing_and_pair_comparison_plans_are_compact(scattered):
    passage = prose(40, "passage")
    rows = [(n, f"{passage} {prose(15, n)}") for n in range(30)]
    scattered.conf.set("spark.sql.debug.maxToStringFields", 1000)
    with recorded_plans() as plans:
        result = dedup_lines(documents(scattered, rows))
        assert_rows_equal(result.select("document.doc_id", "document.text"), rows)
    all_plans = "".join(plans[scattered])
    assert re.search(r"bit_count\(\(w0#\d+L \^ w0#", all_plans)
    assert not re.search(r"start#\d+ \+ ", all_plans)
    assert max(len(plan) for plan in plans[scattered] if "bit_xor" in plan) < 80_000


def test_signature_contains_minimum_hash_per_bin(spark):
    lines = [("😀" + prose(200, n))[:n] for n in (*range(1, 42), 700)]
    expected = []
    for doc_id, line in enumerate(lines):
        hashes = (
            xxhash.xxh64_intdigest(shingle.encode("utf-32-be"), 42)
            for shingle in shingles(line)
        )
        min_hashes = dict(
            sorted((divmod((h >> 24) * 40, 1 << 40) for h in hashes), reverse=True)
        )
        expected.append((doc_id, 0, [min_hashes.get(bin_id) for bin_id in range(40)]))
    rows = [(doc_id, 0, line) for doc_id, line in enumerate(lines)]
    lines_df = frame(spark, rows, "doc_id long, line_no int, line string")
    assert (
        sorted(map(tuple, _minhash_signatures(lines_df, LineMatchConfig()).collect()))
        == expected
    )


def test_hashes_are_non_nullable_and_bitmap_filter_short_circuits(scattered):
    passage = prose(40, "passage")
    rows = [(n, f"{passage} {prose(15, n)}") for n in range(30)]
    scattered.conf.set("spark.sql.debug.maxToStringFields", 1000)
    with recorded_plans() as plans:
        result = dedup_lines(documents(scattered, rows))
        assert_rows_equal(result.select("document.doc_id", "document.text"), rows)
    assert re.search(r"coalesce\(.*, 0\) AS hash_0#", plans[scattered][0])
    (pair_plan,) = (plan for plan in plans[scattered] if "bit_count" in plan)
    assert pair_plan.count("bit_count((w0#") > pair_plan.count("bit_count((w63#") > 0
    assert scattered.conf.get("parquet.enable.dictionary", None) is None
