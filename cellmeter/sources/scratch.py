"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources import files

_scratch_dirs: list[str] = []


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="cellmeter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that all executors can access."""
    path = files.create_unique_folder(
        spark, f"{get_scratch_root(spark).rstrip('/')}/cellmeter", prefix
    )
    _scratch_dirs.append(path)
    return path


@contextmanager
def tidy_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove scratch directories created in the block. Consume their data before it exits."""
    initial_count = len(_scratch_dirs)
    try:
        yield
    finally:
        while len(_scratch_dirs) > initial_count:
            files.remove_if_owned(spark, _scratch_dirs.pop())


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` with an eager checkpoint that survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write to Parquet and read the result back.

    Downstream plans then get accurate size statistics for broadcast decisions, and benefit from
    column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
