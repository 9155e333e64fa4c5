"""Token shard file format that gives training data loaders random access without Spark.

Token IDs from all documents are concatenated and stored as patched frame-of-reference (PFOR) blocks,
followed by an index of little-endian 64-bit integers:

====================  =================================================
blocks + 1 integers   byte offsets delimiting the blocks
documents + 1         token offsets delimiting the documents
2 x documents         document IDs, then their null mask (1 = null)
2 integers, 8 bytes   block count and document count, then `MAGIC`
====================  =================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import (
    iter_bounded_ranges,
    build_list_array,
    sizes_to_offsets,
)
from tallyhouse.llm.tokens.pfor import (
    BLOCK_SIZE,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)

MAGIC = b"TOKPFOR1"
IDS_PER_READ = 1_000_000

_TRAILER_FORMAT = "<qq8s"


class ShardWriter:
    """Appends documents to an open shard file. Full blocks are written immediately; the index is buffered in memory."""

    def __init__(self, file: pa.NativeFile, percentile: float = PERCENTILE):
        self._file, self._percentile = file, percentile
        self._pending = np.empty(0, np.uint32)
        self._block_sizes = []
        self._doc_sizes = []
        self._doc_ids = []
        self.n_docs = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token IDs."""
        self._doc_ids.append(doc_ids)
        self._doc_sizes.append(token_counts)
        self.n_docs += len(token_counts)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._pending, token_ids.astype(np.uint32)])
        full_blocks, self._pending = np.split(
            token_ids, [len(token_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Write the last block and the index."""
        self._write_blocks(self._pending)
        block_offsets = sizes_to_offsets(np.concatenate(self._block_sizes))
        doc_offsets = sizes_to_offsets(
            np.concatenate([np.empty(0, np.int64), *self._doc_sizes])
        )
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        for section in (
            block_offsets,
            doc_offsets,
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(),
        ):
            self._file.write(section.astype("<i8").tobytes())
        self._file.write(
            struct.pack(_TRAILER_FORMAT, len(block_offsets) - 1, self.n_docs, MAGIC)
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, offsets = encode_blocks(token_ids, self._percentile)
        self._file.write(data.tobytes())
        self._block_sizes.append(np.diff(offsets))


class ShardReader:
    """Random-access reader for an open shard file, backed by its index.

    Attributes:
        doc_ids: The ID of each document.
        offsets: The token offsets that delimit the documents.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        index_end = file.size() - trailer_size
        trailer = file.read_at(trailer_size, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("this is no token file, or it was cut short")
        n_blocks, n_docs, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        section_ends = np.cumsum([n_blocks + 1, n_docs + 1, n_docs, n_docs])
        index = np.frombuffer(
            file.read_at(8 * section_ends[-1], index_end - 8 * section_ends[-1]), "<i8"
        )
        self._blocks, self.offsets, doc_ids, is_null = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null > 0)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions [start, stop), reading only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        offsets = self._blocks[first_block : (stop + BLOCK_SIZE - 1) // BLOCK_SIZE + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield all documents in batches of (document IDs, token offsets, token IDs)."""
        for start, stop in iter_bounded_ranges(self.offsets, IDS_PER_READ):
            offsets = self.offsets[start : stop + 1]
            token_ids = self.ids(offsets[0], offsets[-1]).view(np.int32)
            yield self.doc_ids[start:stop], offsets[:-1], build_list_array(
                offsets - offsets[0], token_ids
            )
