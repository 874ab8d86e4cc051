"""Token ids stored in raw binary shards, with a perfect-hash index for lookup by document key.

Directory layout::

    shards/*.bin    raw little-endian ids; 16 bits each if the vocabulary fits
    index/*.mph     a minimal perfect hash of one bucket of keys, followed by one entry per key
    keys/           the keys as Parquet, since a perfect hash cannot enumerate them
    manifest.json   the id dtype and file list; written last as the commit marker

Every task attempt writes to a unique file name, and the manifest lists only the files of attempts
that Spark accepted. A failed or retried task may leave an orphan file but cannot corrupt the store.
"""

import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.arrays import from_utf8_buffers, prefix_sums, find_run_starts
from cellmeter.llm.frames import (
    get_shuffle_partitions,
    materialize_to_storage,
    sanitized_text,
)
from cellmeter.llm.perfect_hash import PerfectHash, compute_fingerprints
from cellmeter.llm.tokenizing import Encoder, WordTokenCache
from cellmeter.operators.ordered import with_running_aggregate
from cellmeter.session import settings
from cellmeter.sources import files

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<u4")]
)
_LOCATION_SCHEMA = "doc_id long, copy long, shard int, offset long, n_tokens long"
_KEYS_PER_BUCKET = 2**20
_IDS_PER_READ = 2**20
# Keep batches small: encoding allocates temporary arrays many times the batch size, and both the
# JVM and the Python worker buffer the batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def write_token_store(
    docs: DataFrame, path: str, encoder: Encoder, end_id: int
) -> "TokenStore":
    """Tokenize every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``, and a null ``doc_id`` sorts first. Rows with
    a duplicate ``doc_id`` are all kept, ordered by text hash and keyed by a zero-based ``copy``
    index. Empty input produces an empty store. ``path`` must not exist yet, and must be on a file
    system accessible to both Spark and Arrow.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists; a token store is never overwritten")
    folder = _RawFileStore(files.qualify_path(spark, path))
    id_type = "<u2" if max(encoder.id_count - 1, end_id) < 2**16 else "<u4"
    write_partition = partial(_write_shard, folder, encoder, end_id, id_type)
    with settings(spark, _SMALL_ARROW_BATCH_CONF):
        locations = materialize_to_storage(
            _range_partition_by_key(docs).mapInArrow(
                write_partition, _LOCATION_SCHEMA + ", file string"
            )
        )

    # Collects only one row per task that wrote a shard.
    shard_totals = (
        locations.groupBy("shard", "file")
        .agg(F.sum("n_tokens"), F.count("*"))
        .collect()
    )
    shards, n_tokens, n_documents = {}, 0, 0
    for shard, file, shard_tokens, shard_documents in sorted(shard_totals):
        shards[shard] = {"file": file, "start": n_tokens, "n_tokens": shard_tokens}
        n_tokens = n_tokens + shard_tokens
        n_documents = n_documents + shard_documents

    n_buckets = max(get_shuffle_partitions(docs), n_documents // _KEYS_PER_BUCKET + 1)
    keyed_locations = materialize_to_storage(_add_copy_index(locations))
    keyed_locations.select("doc_id", "copy").write.parquet(f"{folder.path}/keys")
    by_bucket = keyed_locations.withColumn("bucket", _bucket(n_buckets)).groupBy(
        "bucket"
    )
    index_files = by_bucket.applyInArrow(
        lambda table: _write_index(folder, table), "bucket long, file string"
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "n_buckets": n_buckets,
        "shards": shards,
        "index": dict(index_files.collect()),
    }
    with folder.create("manifest.json") as file:
        file.write(json.dumps(manifest, indent=1).encode())
    return TokenStore(folder.path)


class TokenStore:
    """Token store reader supporting point lookups without Spark and bulk lookups by DataFrame."""

    def __init__(self, path: str):
        self._folder = _RawFileStore(path)
        with self._folder.open("manifest.json") as file:
            self.manifest = json.loads(file.read())
        self._hashes: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes two reads once the bucket's hash is cached."""
        key_str = f"{copy}" if doc_id is None else f"{doc_id}:{copy}"
        bucket = zlib.crc32(key_str.encode()) % self.manifest["n_buckets"]
        key = pa.record_batch(
            {"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]}
        )
        found, entries = self._look_up(bucket, _encode_index_keys(key))
        if not len(found):
            return None
        _, offset, shard, length = entries[0].tolist()
        return self._ids(shard, offset, length)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, with the same schema as :meth:`fetch`."""
        keys = spark.read.schema("doc_id long, copy long").parquet(
            f"{self._folder.path}/keys"
        )
        return self.fetch(keys)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the documents for the given (``doc_id``, ``copy``) keys, skipping unknown keys.

        ``start`` is the document's global token offset in the store, and ``ids`` holds its
        ``n_tokens`` ids as little-endian uint32 values.
        """
        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), F.col("copy").cast("long")
        )
        return (
            lookup_keys.dropna(subset="copy")
            .withColumn("bucket", _bucket(self.manifest["n_buckets"]))
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(self._find_places, _LOCATION_SCHEMA)
            .repartition(
                get_shuffle_partitions(keys),
                "shard",
                F.floor(F.col("offset") / _IDS_PER_READ),
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read_places,
                "doc_id long, copy long, start long, n_tokens long, ids binary",
            )
        )

    def _find_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            for start, end in pairwise([*find_run_starts(buckets), len(batch)]):
                found, entries = self._look_up(
                    int(buckets[start]), _encode_index_keys(batch[start:end])
                )
                keys = batch.take(start + found)
                shards = entries["shard"]
                offsets = entries["offset"]
                lengths = entries["length"]
                yield _build_index_batch(
                    keys["doc_id"], keys["copy"], shards, offsets, lengths
                )

    def _read_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read the token ids at each location, coalescing reads of contiguous documents in a shard."""
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in batch.schema.names[2:]
            )
            gaps = offsets - prefix_sums(lengths)[:-1]
            run_starts = find_run_starts(shards, gaps, offsets // _IDS_PER_READ)
            for start, end in pairwise([*run_starts, len(batch)]):
                doc_offsets = prefix_sums(lengths[start:end])
                ids = self._ids(shards[start], offsets[start], doc_offsets[-1]).astype(
                    "<u4"
                )
                shard_start = self.manifest["shards"][str(shards[start])]["start"]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:end],
                        "copy": batch["copy"][start:end],
                        "start": shard_start + offsets[start:end],
                        "n_tokens": lengths[start:end],
                        "ids": from_utf8_buffers(ids.view(np.uint8), 4 * doc_offsets),
                    }
                )

    def _look_up(self, bucket: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``keys`` found in the bucket, and their index entries."""
        file_name = self.manifest["index"].get(str(bucket))
        if file_name is None:
            return np.empty(0, np.int64), np.empty(0, _INDEX_ENTRY_DTYPE)
        with self._folder.open(file_name) as file:
            if bucket not in self._hashes:
                hash_size = int.from_bytes(file.read(8), "little")
                self._hashes[bucket] = (
                    PerfectHash.from_bytes(file.read(hash_size)),
                    8 + hash_size,
                )
            perfect_hash, entries_offset = self._hashes[bucket]
            slots = np.maximum(perfect_hash.slots(keys), 0)
            min_slot = slots.min()
            n_slots = slots.max() - slots.min() + 1
            data = file.read_at(
                n_slots * _INDEX_ENTRY_DTYPE.itemsize,
                entries_offset + min_slot * _INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(data, _INDEX_ENTRY_DTYPE)[slots - min_slot]
        found = np.flatnonzero(entries["fingerprint"] == compute_fingerprints(keys))
        return found, entries[found]

    def _ids(self, shard: int, offset: int, length: int) -> np.ndarray:
        id_type = np.dtype(self.manifest["id_type"])
        with self._folder.open(self.manifest["shards"][str(shard)]["file"]) as file:
            data = file.read_at(length * id_type.itemsize, offset * id_type.itemsize)
        return np.frombuffer(data, id_type, length)


class _RawFileStore:
    """Raw file access under a path or URI, usable from tasks without the JVM."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def open(self, name: str) -> pa.NativeFile:
        fs, path = self._locate(name)
        return fs.open_input_file(path)

    def create(self, name: str) -> pa.NativeFile:
        fs, path = self._locate(name)
        fs.create_dir(path.rpartition("/")[0])
        return fs.open_output_stream(path)

    def _locate(self, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
        path = f"{self.path}/{name}"
        return pyarrow.fs.FileSystem.from_uri(
            path if path[0] == "/" else quote(path, safe=":/@")
        )


def _range_partition_by_key(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the documents, salting duplicates by input partition to limit skew."""
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    partitioned = keyed_docs.repartitionByRange("doc_id", "tie", "origin")
    return partitioned.sortWithinPartitions("doc_id", "tie").select("doc_id", "text")


def _write_shard(
    folder: _RawFileStore,
    encoder: Encoder,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    cache = WordTokenCache()
    file_name = f"shards/{shard:06d}-{uuid4().hex}.bin"
    with folder.create(file_name) as file:
        for batch in chain([first_batch], batches):
            ids, n_rows = encoder.encode(batch["text"], cache), len(batch)
            end_offsets = ids.offsets.to_numpy()[1:]
            file.write(
                np.insert(ids.values.to_numpy().astype(id_type), end_offsets, end_id)
            )
            lengths = np.diff(end_offsets, prepend=0) + 1
            offsets = tokens_written + prefix_sums(lengths)
            tokens_written = offsets[-1]
            locations = _build_index_batch(
                batch["doc_id"],
                pa.repeat(0, n_rows),
                [shard] * n_rows,
                offsets[:-1],
                lengths,
            )
            yield locations.append_column("file", pa.repeat(file_name, n_rows))


def _add_copy_index(locations: DataFrame) -> DataFrame:
    numbered = with_running_aggregate(
        locations,
        "copy",
        F.sum,
        F.lit(1),
        by=["doc_id"],
        chunk=F.col("shard"),
        order=["offset"],
    )
    return numbered.withColumn("copy", F.col("copy") - 1).drop("file")


def _write_index(folder: _RawFileStore, locations: pa.Table) -> pa.Table:
    keys = _encode_index_keys(locations)
    perfect_hash = PerfectHash.build(keys)
    entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
    slots = perfect_hash.slots(keys)
    entries["fingerprint"][slots] = compute_fingerprints(keys)
    for field, column in (
        ("shard", "shard"),
        ("offset", "offset"),
        ("length", "n_tokens"),
    ):
        entries[field][slots] = locations[column].to_numpy()

    bucket = locations["bucket"][0].as_py()
    hash_bytes = perfect_hash.to_bytes()
    file_name = f"index/{bucket:06d}-{uuid4().hex}.mph"
    with folder.create(file_name) as file:
        file.write(
            len(hash_bytes).to_bytes(8, "little") + hash_bytes + entries.tobytes()
        )
    return pa.table({"bucket": [bucket], "file": [file_name]})


def _bucket(buckets: int) -> Column:
    return F.crc32(F.concat_ws(":", "doc_id", "copy")) % buckets


def _encode_index_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode each key as two uint64s. The low bit of the second distinguishes a null id from 0."""
    is_null = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
    columns = [
        rows["doc_id"].fill_null(0).to_numpy(),
        2 * rows["copy"].to_numpy() + is_null,
    ]
    return np.column_stack(columns).view(np.uint64)


def _build_index_batch(
    doc_ids: pa.Array, copy_indices: pa.Array, shards, offsets, lengths
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "copy": copy_indices,
            "shard": np.array(shards, np.int32),
            "offset": np.array(offsets, np.int64),
            "n_tokens": np.array(lengths, np.int64),
        }
    )
