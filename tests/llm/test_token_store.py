import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellmeter.llm import plans
from cellmeter.llm.perfect_hash import PerfectHash
from cellmeter.llm.token_store import TokenStore, write_token_store
from cellmeter.llm.tokenizing import Encoder, WordTokenCache
from cellmeter.session import settings as spark_settings
from tests.llm.support import make_documents, random_text
from tests.support import assert_rows_equal, collect_tuples

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003",
    "  ",
    "a",
    "é",
    "中",
    "😀",
    "7",
    "'s",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
)
MANY_SHARDS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_deduplicated_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(TEXTS, min_size=2, max_size=5), st.sampled_from([0, 200, 2**20]))
def test_word_cache_does_not_change_token_ids(encoder, tokenizer, batches, max_bytes):
    cache = WordTokenCache(max_bytes)
    for texts in [*batches, [""], batches[0]]:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts), cache).to_pylist() == expected


@pytest.mark.parametrize(("max_bytes", "expected"), [(1000, "abc"), (0, "abbcca")])
def test_word_cache_encodes_each_word_once_until_full(max_bytes, expected):
    cache = WordTokenCache(max_bytes)
    encoded_words = []

    def encode(words):
        encoded_words.extend(words.to_pylist())
        return pa.array(
            [[ord(word)] for word in words.to_pylist()], pa.list_(pa.uint32())
        )

    for words in ("ab", "bc", "ca"):
        ids = cache.ids_of(pa.array(list(words)), encode)
        assert ids.to_pylist() == [[ord(word)] for word in words]
    assert "".join(encoded_words) == expected


def test_large_shard_is_encoded_in_small_batches(spark, tokenizer_file, tmp_path):
    class SizeLimitedEncoder(Encoder):
        def encode(self, texts, cache=None):
            if texts.nbytes > 5 * 2**20:
                raise MemoryError(f"a batch of {texts.nbytes} bytes")
            return super().encode(texts, cache)

    docs = spark.range(200).selectExpr(
        "id AS doc_id", "repeat(' something', 6000) AS text"
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store = write_token_store(
            docs, f"{tmp_path}/store", SizeLimitedEncoder(spark, tokenizer_file), 2
        )
    assert store.manifest["n_tokens"] == 200 * 6001
    assert store.get(199).tolist() == store.get(0).tolist()


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tokenizer_file):
    path = str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
    texts = ["Two  Words", "", "é\n!"]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert Encoder(spark, path).encode(pa.array(texts)).to_pylist() == expected


def test_special_tokens_can_be_encoded_as_plain_text(spark, tokenizer, tokenizer_file):
    plain_encoder = Encoder(spark, tokenizer_file, specials_as_text=True)
    (ids,) = plain_encoder.encode(pa.array(["a <|endoftext|>"])).to_pylist()
    assert tokenizer.token_to_id("<|endoftext|>") not in ids
    assert tokenizer.decode(ids) == "a <|endoftext|>"


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 3, np.arange(count) % 3]).astype(
        np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= 100 + count * 3.5 / 8


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_edge_case_documents_round_trip_in_order_and_by_key(
    spark, encoder, tokenizer, tmp_path
):
    rows = [(doc_id, random_text(doc_id % 40, doc_id)) for doc_id in range(200, 10, -1)]
    rows += [
        (None, "no id"),
        (0, None),
        (-(2**62), ""),
        (3, random_text(60_000, 3)),
        *[(7, "again é")] * 90,
    ]
    path = str(tmp_path / "a store")
    with spark_settings(spark, MANY_SHARDS):
        store = write_token_store(
            make_documents(spark, rows).repartition(5), path, encoder, 2
        )

    expected, offset, copy_indices = [], 0, {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        copy_indices[doc_id] = copy_indices.get(doc_id, -1) + 1
        expected.append(
            (
                doc_id,
                copy_indices[doc_id],
                offset,
                len(ids),
                np.array(ids, "<u4").tobytes(),
            )
        )
        offset += len(ids)
    assert_rows_equal(store.read(spark), expected)

    shards = [Path(path, shard["file"]) for shard in store.manifest["shards"].values()]
    stored_ids = np.frombuffer(b"".join(shard.read_bytes() for shard in shards), "<u2")
    assert len(shards) > 3 and stored_ids.astype("<u4").tobytes() == b"".join(
        row[-1] for row in expected
    )

    reopened = TokenStore(path)
    for doc_id, copy_index, *_, ids in expected:
        assert reopened.get(doc_id, copy_index).astype("<u4").tobytes() == ids
    assert not any(reopened.get(doc_id) is not None for doc_id in range(1000, 1500))
    lookup_keys = spark.sql(
        "VALUES (7, 89), (7, 90), (5, 0), (NULL, 0), (0, NULL) keys(doc_id, copy)"
    )
    assert_rows_equal(
        reopened.fetch(lookup_keys).select("doc_id", "copy"), [(7, 89), (None, 0)]
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    path = str(tmp_path / "store")
    empty_docs = make_documents(spark, [])
    store = write_token_store(empty_docs, path, encoder, 2)
    assert store.read(spark).count() == 0 and store.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(empty_docs, path, encoder, 2)


def test_large_token_ids_use_32_bits(spark, encoder, tmp_path):
    store = write_token_store(
        make_documents(spark, [(1, "")]), str(tmp_path / "store"), encoder, 70_000
    )
    assert store.get(1).tolist() == [70_000]


def test_build_token_store_checksums_every_sample_document(
    spark, tokenizer, sample_root
):
    data_dir = sample_root / "sf0.001"
    expected = []
    offset = 0
    for doc_id, text in sorted(
        collect_tuples(pq.read_table(data_dir / "documents.parquet").select([0, 1]))
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids), 0))
        offset += len(ids)
    assert_rows_equal(plans.build_token_store(spark, str(data_dir)), expected)
