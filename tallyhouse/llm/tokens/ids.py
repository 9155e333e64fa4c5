"""The two forms in which a column holds token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import unpack_list_array


def ids_type(packed: bool) -> str:
    """Ids are an array, or packed into bytes as little-endian unsigned 32-bit integers."""
    return "binary" if packed else "array<int>"


def ids_column(ids: pa.ListArray, packed: bool) -> pa.Array:
    """Lists of ids in the form that `ids_type` names."""
    if not packed:
        return ids
    offsets, values = unpack_list_array(ids)
    ends = pa.array(4 * offsets, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values, "<u4"))
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, ends.buffers()[1], data])
