import sys

import pytest

from cellmeter.llm.memory import enable_native_heap_trim


@pytest.mark.skipif(
    sys.platform != "linux", reason="only the allocator of Linux can be trimmed"
)
def test_session_remains_usable_after_enabling_native_heap_trim(spark):
    assert enable_native_heap_trim(spark)
    assert spark.range(3).count() == 3
