"""A merge-on-read Parquet table with upserts whose cost scales with the size of the change."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from framewise.operators.relational import null_safe_join, with_group_aggregates
from framewise.session import task_count
from framewise.sources.folder import open_folder

_MANIFEST = "table.json"
# The number of same-generation deltas that are merged into one delta of the next generation.
DELTAS_PER_MERGE = 8
_BUCKET_BYTES = 256 << 20


class BucketedTable:
    """A table stored as a base, hash-partitioned on ``bucket_by``, and deltas that override it.

    Each change is written once, as a new delta, and committed by a single rename of the manifest.
    For each ``key``, which must include ``bucket_by``, rows from the latest delta take precedence.
    Data files are immutable, so a failure loses only the uncommitted change.

    Deltas are merged by generation, so each row is rewritten a logarithmic number of times, and
    are compacted into the base once they reach its size. Only one writer at a time is supported.
    A writer deletes its own folders one merge after they become unreferenced; `unused_folders`
    lists the orphaned folders of previous writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = open_folder(spark, path)
        self._schema = (
            schema if isinstance(schema, str) else schema.toNullable().toDDL()
        )
        self._key, self._bucket_by = key, bucket_by or key
        self._min_buckets = buckets or task_count(spark)
        self._own_folders: dict[str, Callable[[], None]] = {}

    def exists(self) -> bool:
        """Return whether the initial write has been committed."""
        return self._folder.exists(_MANIFEST)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruning the scan by the ``bucket_by`` values in ``near``.

        A pruned read returns all rows that match those values, and may include others.
        """
        if not self.exists():
            return self._spark.createDataFrame([], self._schema)
        state = self._state()
        base = self._scan([state["base"]], "bucket int")
        in_range = lit(True)
        if near is not None:
            buckets, in_range = self._around(near, state["buckets"])
            base = base.filter(col("bucket").isin(buckets) & in_range)
        base = base.drop("bucket")
        if not state["deltas"]:
            return base
        deltas = self._deltas(state["deltas"]).filter(in_range)
        unchanged = null_safe_join(
            base, deltas.select(*self._key).distinct(), self._key, "left_anti"
        )
        return unchanged.union(
            self._newest(deltas).filter("_is_row").select(*unchanged.columns)
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self._commit(self._with_base(df, self._min_buckets))

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``df`` by key, and delete any other stored rows that match ``keys``."""
        if not self.exists():
            self.create(df)
            return
        state = self._state()
        delta = df.withColumn("_is_row", lit(True))
        if keys is not None:
            delta = delta.unionByName(keys.withColumn("_is_row", lit(False)), True)
        state["version"] += 1
        delta = delta.withColumn("_version", lit(state["version"]).cast("bigint"))
        state["deltas"].append(
            {**self._write(delta.hint("rebalance")), "generation": 0}
        )
        self._commit(state)
        self._merge_deltas(state)

    def compact(self) -> None:
        """Compact all deltas into a new base, scaling the bucket count with the table size."""
        state = self._state()
        self._remove_own_folders_but(state)
        size = sum(part["bytes"] for part in (state["base"], *state["deltas"]))
        self._commit(
            self._with_base(self.read(), max(state["buckets"], size // _BUCKET_BYTES))
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced subfolders, which can be deleted once readers and the writer finish."""
        folders = {name for name, info in self._folder.entries() if not info.is_file}
        return sorted(
            folders - self._in_use(self._state()) if self.exists() else folders
        )

    def _merge_deltas(self, state: dict) -> None:
        deltas = state["deltas"]
        while len(candidates := deltas[-DELTAS_PER_MERGE:]) == DELTAS_PER_MERGE:
            if candidates[0]["generation"] != candidates[-1]["generation"]:
                return
            if sum(delta["bytes"] for delta in deltas) >= state["base"]["bytes"]:
                self.compact()
                return
            self._remove_own_folders_but(state)
            merged = self._write(
                self._newest(self._deltas(candidates)).hint("rebalance")
            )
            deltas[-DELTAS_PER_MERGE:] = [
                {**merged, "generation": candidates[0]["generation"] + 1}
            ]
            self._commit(state)

    def _newest(self, deltas: DataFrame) -> DataFrame:
        with_max_version = with_group_aggregates(
            deltas, self._key, F.max("_version").alias("_newest")
        )
        return with_max_version.filter("_version = _newest").drop("_newest")

    def _around(self, df: DataFrame, n_buckets: int) -> tuple[list[int], Column]:
        """Return the bucket IDs of ``df`` and a min/max predicate to skip Parquet row groups."""
        ranges = (array(F.min(column), F.max(column)) for column in self._bucket_by)
        buckets, *ranges = df.agg(collect_set(self._bucket(n_buckets)), *ranges).first()
        in_range = lit(True)
        for column, (low, high) in zip(self._bucket_by, ranges, strict=True):
            in_range &= isnull(column) | col(column).between(low, high)
        return buckets, in_range

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(n_buckets)).cast("int")

    def _with_base(self, df: DataFrame, n_buckets: int) -> dict:
        bucketed = df.withColumn("bucket", self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        base = self._write(bucketed, "bucket")
        return {"buckets": n_buckets, "base": base, "deltas": [], "version": 0}

    def _write(self, df: DataFrame, *partition_by: str) -> dict:
        name, cleanup = self._folder.create_new("rows")
        self._own_folders[name] = cleanup
        clustered = df.sortWithinPartitions(*partition_by, *self._bucket_by)
        clustered.write.parquet(
            f"{self._folder.uri}/{name}", "append", list(partition_by)
        )
        sizes = (
            info.size or 0 for _, info in self._folder.entries(name, recursive=True)
        )
        return {"folder": name, "bytes": sum(sizes)}

    def _scan(self, parts: Sequence[dict], extra_columns: str) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, {extra_columns}")
        return reader.parquet(
            *(f"{self._folder.uri}/{part['folder']}" for part in parts)
        )

    def _deltas(self, parts: Sequence[dict]) -> DataFrame:
        return self._scan(parts, "_is_row boolean, _version bigint")

    def _state(self) -> dict:
        return json.loads(self._folder.read(_MANIFEST))

    def _commit(self, state: dict) -> None:
        self._folder.write(_MANIFEST, [json.dumps(state).encode()])

    @staticmethod
    def _in_use(state: dict) -> set[str]:
        return {part["folder"] for part in (state["base"], *state["deltas"])}

    def _remove_own_folders_but(self, state: dict) -> None:
        for name in self._own_folders.keys() - self._in_use(state):
            self._own_folders.pop(name)()
