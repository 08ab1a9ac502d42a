"""Helpers for building small, synthetic test corpora."""

import itertools
import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import frame

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "line lines kept blank document count start score label component node fingerprint shard host "
    "length payload address cell norm name bucket a.b `x"
).split()


def words(
    n: int, seed: Hashable, letters: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def prose(n: int, seed: Hashable, **options) -> str:
    return " ".join(words(n, seed, **options))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(frame(spark, rows, "doc_id long, text string"))


def brute_force_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in itertools.combinations(list(roots), 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots
