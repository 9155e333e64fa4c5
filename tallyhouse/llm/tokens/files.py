"""Write and read a corpus as compressed binary files of token IDs.

The output directory contains shards in the `tallyhouse.llm.tokens.shards` format and a Parquet manifest
listing them. Each shard is written to a temporary path and renamed on completion, and the manifest is
written last, so readers never see a partial file and failed tasks can be retried safely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.common.arrays import (
    SLICE_BYTES,
    unpack_list_array,
    build_list_array,
    sizes_to_offsets,
    iter_text_slices,
    to_utf8_buffers,
)
from tallyhouse.llm.common.frames import limit_arrow_batches
from tallyhouse.llm.tokens.chunks import ChunkCache, cache_per_worker
from tallyhouse.llm.tokens.ids import ids_column, ids_type
from tallyhouse.llm.tokens.pfor import PERCENTILE
from tallyhouse.llm.tokens.shards import ShardReader, ShardWriter
from tallyhouse.operators.sequences import total_before
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.storage import Location, claim_output_dir

TOKENS_PER_FILE = 2**27
MANIFEST = "manifest"

_MANIFEST_SCHEMA = "name string, n_docs long, n_tokens long, n_bytes long"
_CHUNKS_PER_CALL = 128


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
    percentile: float = PERCENTILE,
) -> DataFrame:
    """Encode each full `text` with the tokenizers library, append `eos_token_id`, and write in `doc_id` order.

    A null or empty text produces only the EOS token. All rows are written, including duplicates. Ties
    on `doc_id` are broken by text hash, and null IDs sort last. Documents are never split across
    files.

    Args:
        output_dir: A new or empty directory on storage accessible to both Spark and PyArrow.
        tokens_per_file: Token count at which a task rolls over to a new file.
        percentile: Percentage of each block's IDs that must fit within its bit width.

    Returns:
        The manifest, with columns name, n_docs, n_tokens, n_bytes and start (total tokens in preceding files).
    """
    spark = docs_df.sparkSession
    target = claim_output_dir(spark, output_dir)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{output_dir} holds token files already")
    uri = target.arrow_uri()
    limit_arrow_batches(spark)
    get_encoder = cache_per_worker(
        spark, _build_library_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            # Files roll over only between slices, so a slice must not exceed the per-file token limit.
            for row_slice, texts in iter_text_slices(
                batch["text"], min(SLICE_BYTES, tokens_per_file)
            ):
                offsets, ids = unpack_list_array(get_encoder()(texts))
                # Copy the document IDs; a view would keep the batch's texts in memory until the file is finished.
                doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
                yield doc_ids, np.diff(offsets) + 1, np.insert(
                    ids, offsets[1:], eos_token_id
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        slices = encode_batches(batches)
        for file_index, first_slice in enumerate(slices):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07}-{file_index:05}.pfor"
            )
            temp_path = f"{path}/.{file_name}.{uuid4().hex}"
            with file_system.open_output_stream(temp_path) as file:
                writer = ShardWriter(file, percentile)
                for encoded_slice in chain([first_slice], slices):
                    writer.append(*encoded_slice)
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
                file_stats = {
                    "n_docs": writer.n_docs,
                    "n_tokens": writer.n_tokens,
                    "n_bytes": file.tell(),
                }
            file_system.move(temp_path, f"{path}/{file_name}")
            yield pa.RecordBatch.from_pylist([{"name": file_name, **file_stats}])

    sort_keys = [col("doc_id").asc_nulls_last(), col("digest")]
    hashed_df = docs_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text")
    ).toDF("doc_id", "text", "digest")
    sorted_df = hashed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with ScratchDir(spark) as scratch:
        manifest_df = total_before(
            scratch.save(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)),
            "n_tokens",
            ["name"],
        )
        manifest_df.withColumnRenamed("total_before", "start").write.parquet(
            (target / MANIFEST).uri
        )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest listing the token files in `input_dir`."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        (Location(spark, input_dir) / MANIFEST).uri
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per stored document with doc_id, start (global token offset), n_tokens and token_ids.

    If `packed` is set, the IDs are stored as binary (little-endian uint32) instead of an array.
    """
    uri = Location(spark, input_dir).arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['name']}") as file:
                for doc_ids, offsets, ids in ShardReader(file).documents():
                    token_counts = ids.value_lengths().cast(pa.int64())
                    columns = [
                        doc_ids,
                        entry["start"] + offsets,
                        token_counts,
                        ids_column(ids, packed),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                    )

    manifest_df = read_manifest(spark, input_dir).select("name", "start")
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    return partitioned_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, token_ids {ids_type(packed)}",
    )


def _build_library_encoder(content: str) -> ChunkCache:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Each item of pre-tokenized input runs through the full tokenizer pipeline independently.
    def encode_with_word_ids(chunks: list[str]) -> pa.ListArray:
        ids, token_counts = [], []
        for batch in _batch_chunks(chunks):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return build_list_array(
            sizes_to_offsets(np.concatenate(token_counts)), np.array(ids, np.int32)
        )

    byte_lengths = _token_byte_lengths(tokenizer)

    def encode_with_byte_lengths(chunks: list[str]) -> pa.ListArray:
        ids = []
        for batch in _batch_chunks(chunks):
            ids += tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        return build_list_array(
            np.searchsorted(
                sizes_to_offsets(byte_lengths[ids]),
                to_utf8_buffers(pa.array(chunks))[1],
            ),
            ids,
        )

    # The library is a third faster without offset tracking.
    return ChunkCache(
        encode_with_word_ids if byte_lengths is None else encode_with_byte_lengths
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths indexed by token ID, or None unless the tokenizer is plain, lossless byte-level BPE."""
    vocab = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and vocab.keys() >= set(ByteLevel.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens.values())
    )
    if not is_plain_byte_level:
        return None
    byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    for token, token_id in vocab.items():
        byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )
    return byte_lengths


def _batch_chunks(chunks: list[str]) -> Iterator[list[str]]:
    return (
        chunks[start : start + _CHUNKS_PER_CALL]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL)
    )
