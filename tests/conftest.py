import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from framewise.session import build_session
from framewise.sources.tables import TABLE_SCHEMAS
from tests.awkward import EDGE_CASE_ROWS
from tests.building import arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Start outside the repository so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at its three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, data_root, tmp_path_factory) -> str:
    """Copy the smallest sample dataset, appending edge-case rows to every table."""
    output_dir = tmp_path_factory.mktemp("data")
    for name, schema in TABLE_SCHEMAS.items():
        edge_cases = arrow_table(EDGE_CASE_ROWS[name], schema)
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def scattered(spark) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast, to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
