"""Marker file, listing and move helpers for any Hadoop-compatible file system.

The library only deletes within directories created by :func:`create_unique_folder` in this process.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

# Reuse threads, because each has to open its own connection to the JVM.
_io_pool = ThreadPoolExecutor(16, "cellmeter-files")
_owned_folders: set[str] = set()


def parallel_map(func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item concurrently, using threads because the calls are I/O-bound."""
    if len(items) < 2:
        return [func(item) for item in items]
    futures = [_io_pool.submit(func, item) for item in items]
    # Wait for all futures before raising, so that none is still running when the job is retried.
    wait(futures)
    return [future.result() for future in futures]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filter_existing_paths(spark, [path]))


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    if not paths:
        return []
    system, _ = _locate(spark, paths[0])
    as_location = _get_hadoop_class(spark, "fs.Path")
    exists_flags = parallel_map(lambda path: system.exists(as_location(path)), paths)
    return [path for path, path_exists in zip(paths, exists_flags) if path_exists]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark resolves it."""
    system, hadoop_path = _locate(spark, path)
    return system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, and its parent directory if needed."""
    system, hadoop_path = _locate(spark, path)
    system.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    system, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in system.globStatus(hadoop_path) or []
    )


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files under ``source`` to the same relative paths under ``target``.

    Existing files are not overwritten. An interrupted move can be resumed by calling this again.
    """
    system, _ = _locate(spark, source)
    move = partial(
        _move_or_list, system, _get_hadoop_class(spark, "fs.Path"), source, target
    )
    entries = [""]
    while entries:
        entries = [
            child for children in parallel_map(move, entries) for child in children
        ]


def _move_or_list(
    system, as_location, source: str, target: str, entry: str
) -> list[str]:
    """Move ``entry`` if it is missing from the target; otherwise return its non-hidden children."""
    source_path = as_location(source + entry)
    target_path = as_location(target + entry)
    if not system.exists(target_path):
        if not system.rename(source_path, target_path):
            raise OSError(f"Could not move {source}{entry} to {target}")
        return []
    statuses = system.listStatus(source_path) if system.isDirectory(source_path) else []
    names = (status.getPath().getName() for status in statuses)
    return [f"{entry}/{name}" for name in names if not name.startswith(("_", "."))]


def create_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a directory named ``<label>.<uuid>`` and register it as owned by this process."""
    path = f"{parent.rstrip('/')}/{label}.{uuid4().hex}"
    system, hadoop_path = _locate(spark, path)
    system.mkdirs(hadoop_path)
    _owned_folders.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if it is within a directory this process owns; return whether it was."""
    is_owned = any(
        f"{path}/".startswith(f"{folder}/") for folder in tuple(_owned_folders)
    )
    if not is_owned or ".." in path.split("/"):
        return False
    system, hadoop_path = _locate(spark, path)
    system.delete(hadoop_path, True)
    _owned_folders.discard(path)
    return True


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
