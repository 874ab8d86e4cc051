import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cellmeter import schemas
from cellmeter.session import settings
from cellmeter.sources.jdbc import session_database
from cellmeter.sources.topic import read_parquet_stream
from tests import odd_data
from tests.support import NO_BROADCAST, make_arrow_table, at


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.checkpoint.dir": f"{scratch_dir}/shared",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A UTC offset with a half hour exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # These settings only reduce fixed overhead, which dominates on small inputs.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = SparkSession.builder.master("local[*]").config(map=config).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.tables(seed=1))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so tests use the same join strategy as large datasets."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def database(spark):
    """Provide an embedded, in-process database."""
    with session_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture(params=["folder", "database"])
def place(request, tmp_path):
    """Parametrize a test over the table storage backends."""
    if request.param == "folder":
        return str(tmp_path / "tables")
    return request.getfixturevalue("database")


@pytest.fixture
def send(spark, tmp_path):
    """``send(*payloads)`` writes one batch to a topic directory and returns a stream over it."""
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    offsets, batch_ids = count(), count()

    def write_batch(*payloads, arrivals=None):
        rows = [
            (0, next(offsets), at(seconds), None, value)
            for value, seconds in zip(
                payloads, arrivals or [0] * len(payloads), strict=True
            )
        ]
        pq.write_table(
            make_arrow_table(schemas.RECORD, rows),
            topic_dir / f"{next(batch_ids)}.parquet",
        )
        return read_parquet_stream(spark, str(topic_dir))

    return write_batch


@pytest.fixture
def crash_once(monkeypatch):
    """``crash_once(owner, name)`` makes one call to a method fail, before or after it executes."""

    def inject_failure(owner, name, after=False, skip=0):
        original = getattr(owner, name)
        call_counter = count()

        def fail_once(*args, **kwargs):
            if next(call_counter) != skip:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise OSError("simulated crash")

        monkeypatch.setattr(owner, name, fail_once)

    return inject_failure
