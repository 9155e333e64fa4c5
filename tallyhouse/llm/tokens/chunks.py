"""Cache tokenization results to avoid re-tokenizing repeated words.

Common tokenizers never merge across the start of a whitespace run. Texts are split at these
boundaries into chunks (a word plus its leading whitespace), and the per-chunk results are
concatenated to produce the result for each text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tallyhouse.llm.common.arrays import (
    unpack_list_array,
    build_list_array,
    from_utf8_buffers,
    to_utf8_buffers,
)

MEMO_BYTES = 48 * 2**20

# Tokenized both whole and in chunks to detect tokenizers that use context across chunk boundaries.
_PROBE_TEXT = "It's  one of the\n\n best , in New York 12 345 \t é\u00a0 ! 中 文 \u0301a <|endoftext|>  end  "

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates ``build(*arguments)`` once per Python worker.

    The instance is cached in a broadcast value, which a worker retains for as long as its tasks use it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(build, *arguments))}
    )

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat, ordered array of chunks and the offsets that delimit each text within it."""
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # Non-ASCII whitespace has UTF-8 lead byte C2, E1, E2 or E3. Don't split after characters with these lead bytes.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, starts), np.searchsorted(starts, offsets)


class ChunkCache:
    """Per-chunk LFU cache for a function that maps texts to integer lists.

    Falls back to processing whole texts if chunking changes the function's output on a probe text.
    Pass `separable` to skip the probe and enable or disable chunking explicitly.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.ListArray],
        separable: bool | None = None,
    ):
        self._compute = compute_fn
        self._chunks = pa.array([], pa.large_string())
        self._results = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        if separable is None:
            separable = self._by_chunk(pa.array([_PROBE_TEXT])).equals(
                compute_fn([_PROBE_TEXT])
            )
        self._separable = separable

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._by_chunk(texts)
            if self._separable
            else self._compute(texts.to_pylist())
        )

    def _by_chunk(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = split_chunks(texts)
        dict_array = chunks.dictionary_encode()
        cache_indices = self._slots(dict_array.dictionary)
        offsets, values = unpack_list_array(
            self._results.take(cache_indices).take(dict_array.indices)
        )
        while self._chunks.nbytes + self._results.nbytes > MEMO_BYTES:
            retained_indices = np.sort(np.argsort(-self._uses)[: len(self._uses) // 2])
            self._chunks, self._results = self._chunks.take(
                retained_indices
            ), self._results.take(retained_indices)
            self._uses = self._uses[retained_indices]
        return build_list_array(offsets[text_offsets], values)

    def _slots(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, computing and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = distinct_chunks.take(misses)
            results = self._compute(new_chunks.to_numpy(zero_copy_only=False).tolist())
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._results = pa.concat_arrays([self._results, results])
            self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
        return cache_indices
