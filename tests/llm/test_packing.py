"""Round-trip tests for integer packing."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ordertrail.llm.packing import pack, pack_runs, unpack, unpack_runs


@settings(deadline=None, database=None)
@given(runs=st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=8), max_size=5))
@example(runs=[[], list(range(2**15)), [], [2**63 - 1] * 40_000, [127, 128]])
def test_packing_round_trips_flat_arrays_and_runs(runs):
    values = np.array(list(chain(*runs)), np.int64)
    assert unpack(pack(values)).tolist() == values.tolist()
    packed = pa.chunked_array([pack_runs(values, np.cumsum([0, *map(len, runs)]))])
    assert unpack_runs(packed).tolist() == values.tolist()
    assert [unpack_runs(packed.slice(i, 1)).tolist() for i in range(len(runs))] == runs
