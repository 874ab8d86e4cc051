from itertools import batched

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm.arrays import slice_by_bytes, to_utf8_buffers, rebatch_by_group

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text(max_size=30)), st.integers(1, 50), st.integers(0, 3))
def test_slices_cover_each_text_exactly_once(texts, target_bytes, offset):
    array = pa.array(texts, pa.string())[offset:]
    chunks = [array[chunk_slice] for chunk_slice in slice_by_bytes(array, target_bytes)]
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts[offset:]
    assert (
        b"".join(to_utf8_buffers(chunk)[0].tobytes() for chunk in chunks)
        == "".join(texts[offset:]).encode()
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 80))
def test_rebatch_does_not_split_groups(groups, rows_per_batch, target_bytes):
    groups.sort()
    batches = (
        pa.record_batch({"group": list(rows)})
        for rows in batched(groups, rows_per_batch)
    )
    rebatched = [
        batch["group"].to_pylist() for batch in rebatch_by_group(batches, target_bytes)
    ]
    assert sum(rebatched, []) == groups and all(rebatched)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(groups))


def test_rebatch_bounds_batch_size_for_small_groups():
    batch = pa.record_batch({"group": np.arange(10_000)})
    assert (
        max(
            chunk.nbytes
            for chunk in rebatch_by_group([batch[:5000], batch[5000:]], 800)
        )
        <= 1600
    )
