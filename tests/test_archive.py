"""Tests for upserts, deletes and compaction in the archive's bucketed tables."""

import random
import re

import pytest

from framewise.plans.analysis import analyze_samples
from framewise.sources.bucketed_table import DELTAS_PER_MERGE, BucketedTable
from framewise.sources.folder import Folder
from tests.building import (
    entry,
    frame,
    modification_times,
)
from tests.comparing import assert_rows_equal

KEY_VALUE_SCHEMA = "key int, value string"


def test_replace_upserts_and_deletes_without_modifying_existing_files(spark, tmp_path):
    BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=1000).create(
        frame(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], KEY_VALUE_SCHEMA)
    )
    mtimes_before = modification_times(tmp_path, "**/*.parquet")
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        frame(spark, [(1, "new"), (None, "e")], KEY_VALUE_SCHEMA),
        frame(spark, [(1,), (2,)], "key int"),
    )
    assert_rows_equal(table.read(), [(1, "new"), (3, "c"), (None, "e")])
    assert_rows_equal(
        table.read(near=frame(spark, [(3,)], "key int")).dropna(), [(3, "c")]
    )

    table.compact()
    table.compact()
    assert_rows_equal(table.read(), [(1, "new"), (3, "c"), (None, "e")])
    assert mtimes_before.items() <= modification_times(tmp_path, "**/*.parquet").items()
    assert {path.parent.parent.name for path in mtimes_before} < set(
        table.unused_folders()
    )


def test_bytes_written_scale_with_batch_size_not_table_size(spark, tmp_path):
    rng = random.Random(0)
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected, file_sizes, bytes_written = {}, {}, []
    for keys in (
        range(20_000),
        *(rng.sample(range(19_900, 20_300), 100) for _ in range(20)),
    ):
        rows = {key: rng.randbytes(16).hex() for key in keys}
        expected |= rows
        table.replace(frame(spark, rows.items(), KEY_VALUE_SCHEMA))
        new_file_sizes = {
            path: path.stat().st_size
            for path in tmp_path.rglob("*.parquet")
            if path not in file_sizes
        }
        bytes_written.append(sum(new_file_sizes.values()))
        file_sizes |= new_file_sizes
    assert_rows_equal(table.read(), expected.items())
    delta_sizes = [
        size for batch, size in enumerate(bytes_written) if batch % DELTAS_PER_MERGE
    ]
    assert (
        max(delta_sizes) < 1.1 * min(delta_sizes)
        and sum(bytes_written[1:]) < bytes_written[0] / 4
    )


def test_deltas_larger_than_base_are_compacted_into_base(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=1)
    for batch in range(DELTAS_PER_MERGE + 1):
        table.replace(frame(spark, [(batch % 2, str(batch))], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(0, "8"), (1, "7")])
    assert len(table.read().inputFiles()) == 1


def test_interrupted_replace_preserves_committed_data(spark, tmp_path, monkeypatch):
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=1)
    table.create(frame(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))

    def fail_before_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write", fail_before_commit)
        table.replace(frame(spark, [(1, "lost"), (4, "lost")], KEY_VALUE_SCHEMA))

    reopened = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert_rows_equal(reopened.read(), [(1, "a"), (2, "b")])
    reopened.replace(frame(spark, [(1, "new"), (3, "c")], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(1, "new"), (2, "b"), (3, "c")])
