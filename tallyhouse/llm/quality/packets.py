"""Pack small integer records into compressed rows to keep n-gram shuffles smaller than the source text.

Stored one per row, a corpus's n-grams would take several times its size. A packet holds all records
that one slice of a task sends to one `route` (target partition). The first column is delta-encoded, and
all columns are split into 7-bit varint planes. Each plane holds only the values that need it and is
entropy-coded separately. `kind` distinguishes the tables that share a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.common.arrays import (
    iter_bounded_ranges,
    sizes_to_offsets,
    find_run_starts,
    sum_by_key,
)

PACKET_SCHEMA = "route int, kind int, size int, columns array<array<binary>>"
RECORDS_PER_BATCH = 400_000


class Records(NamedTuple):
    """Records decoded from packets with the same route and kind, as int64 columns."""

    route: int
    kind: int
    columns: list[np.ndarray]


def pack(routes: np.ndarray, kind: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode one packet per route, preserving record order. An ascending first column compresses best."""
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    routes = routes[order]
    starts = find_run_starts(routes)
    bounds = np.append(starts, len(routes))
    first_column, *other_columns = (column[order] for column in columns)
    deltas = np.diff(first_column, prepend=0)
    deltas[starts] = first_column[starts]

    compress = zstandard.ZstdCompressor(
        compression_params=_build_huffman_only_params()
    ).compress
    packets = [[[] for _ in columns] for _ in starts]
    for column_index, column in enumerate((deltas.view(np.uint64), *other_columns)):
        for plane, offsets in _encode_varint_planes(column, bounds):
            for packet_index in np.flatnonzero(np.diff(offsets)):
                packets[packet_index][column_index].append(
                    compress(plane[offsets[packet_index] : offsets[packet_index + 1]])
                )
    headers = {
        "route": routes[starts],
        "kind": np.full(len(starts), kind),
        "size": np.diff(bounds),
    }
    headers = {name: values.astype(np.int32) for name, values in headers.items()}
    return pa.record_batch(
        {**headers, "columns": pa.array(packets, pa.list_(pa.list_(pa.binary())))}
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Decode packets and yield their records in order, in chunks of bounded size."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_column(packets: Iterable[list[bytes]]) -> np.ndarray:
        values = np.empty(0, np.int64)
        for blobs in reversed(list(zip_longest(*packets))):
            plane = np.frombuffer(
                b"".join(map(decompress, filter(None, blobs))), np.uint8
            )
            high_bits = values << 7
            values = (plane & 0x7F).astype(np.int64)
            values[np.flatnonzero(plane > 0x7F)] |= high_bits
        return values

    for batch in batches:
        routes, kinds, sizes = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("route", "kind", "size")
        )
        for run_start, run_end in pairwise(
            [*find_run_starts(routes << 32 | kinds), len(batch)]
        ):
            for start, end in iter_bounded_ranges(
                sizes_to_offsets(sizes[run_start:run_end]), RECORDS_PER_BATCH
            ):
                rows = slice(run_start + start, run_start + end)
                deltas, *other_columns = map(
                    decode_column, zip(*batch["columns"][rows].to_pylist())
                )
                prefix_sums = sizes_to_offsets(deltas)
                first_column = prefix_sums[1:] - np.repeat(
                    prefix_sums[sizes_to_offsets(sizes[rows])[:-1]], sizes[rows]
                )
                yield Records(
                    int(routes[run_start]),
                    int(kinds[run_start]),
                    [first_column, *other_columns],
                )


def shuffle_by_route(
    packets: DataFrame,
    num_routes: int,
    reducer: Callable[[int, Iterator[Records]], Iterator[pa.RecordBatch]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle packets into one partition per route and stream their records to `reducer`, sorted by kind."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for route, chunks in groupby(unpack(batches), lambda chunk: chunk.route):
            yield from reducer(route, chunks)

    return (
        packets.repartitionById(num_routes, "route")
        .sortWithinPartitions("route", "kind")
        .mapInArrow(reduce_partition, schema)
    )


def sum_batches_by_key(
    batches: Iterable[Iterable[np.ndarray]],
    aggregate: Callable[..., tuple[np.ndarray, ...]] = sum_by_key,
) -> tuple[np.ndarray, ...]:
    """Incrementally sum column batches by key with `aggregate`, keeping memory proportional to the distinct keys."""
    buffer, num_aggregated, num_pending = [], 0, 0
    for batch in batches:
        buffer.append(tuple(batch))
        num_pending += len(buffer[-1][0])
        if num_pending > max(num_aggregated, RECORDS_PER_BATCH):
            buffer = [aggregate(*map(np.concatenate, zip(*buffer)))]
            num_aggregated, num_pending = len(buffer[0][0]), 0
    return aggregate(*map(np.concatenate, zip(*buffer)))


def _build_huffman_only_params() -> zstandard.ZstdCompressionParameters:
    """Configure zstd to skip short matches, which cost more than they save as word ids only repeat by chance."""
    return zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)


def _encode_varint_planes(
    values: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each varint byte plane, least significant first, with `bounds` mapped to offsets in that plane.

    Each byte holds seven data bits and uses its top bit as the continuation flag.
    """
    while len(values):
        has_more = values > 0x7F
        yield values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7, bounds
        remaining_indices = np.flatnonzero(has_more)
        values = values[remaining_indices] >> 7
        bounds = np.searchsorted(remaining_indices, bounds)
