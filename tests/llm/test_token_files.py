"""Tests for token files: PFOR block encoding, the shard format and Spark round trips."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import (
    BYTE_TOKENIZER,
    EOS_TOKEN_ID,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tallyhouse.llm.tokens.files import read_token_files, write_token_files
from tallyhouse.llm.tokens.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from tallyhouse.llm.tokens.shards import ShardReader, ShardWriter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0),
)
def test_blocks_round_trip_for_any_bit_width(
    count, typical_bits, outlier_bits, percentile, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        0, 2 ** np.where(rng.random(count) < 0.05, outlier_bits, typical_bits)
    )
    values += rng.integers(0, 2**32 - values.max(initial=0))
    data, offsets = encode_blocks(values, percentile)
    assert decode_blocks(data, offsets[:-1])[:count].tolist() == values.tolist()


def test_patches_outlier_without_increasing_block_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 8
    values[5] += 2**18
    data, _ = encode_blocks(values)
    assert data[:7].tobytes() == (1_000_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert len(data) == 7 + 3 * BLOCK_SIZE // 8 + 3


def test_shard_reader_supports_random_access_and_rejects_truncated_files():
    token_ids = np.random.default_rng(0).integers(0, 50_000, 1000)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.append(pa.array([7, None]), np.array([100, 200]), token_ids[:300])
    writer.append(pa.array([9]), np.array([700]), token_ids[300:])
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.offsets.tolist()) == (
        [7, None, 9],
        [0, 100, 300, 1000],
    )
    for start, stop in ((0, 1000), (127, 129), (256, 384), (999, 1000), (128, 128)):
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(pa.BufferReader(content[:-3]))


def test_writes_edge_case_long_and_duplicate_rows_in_order(spark, tmp_path, ids_of):
    long_text = "word " * 450_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "another"),
        (None, "no id"),
        (-9, long_text),
        (2**62, "last"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        docs_df,
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        EOS_TOKEN_ID,
        tokens_per_file=1000,
    )

    stored_rows = collect_rows(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "token_ids"
    )
    start_offsets, token_counts, doc_ids, _ = zip(*stored_rows)
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert list(start_offsets) == np.cumsum([0, *token_counts[:-1]]).tolist()
    assert sorted(map(str, (row[2:] for row in stored_rows))) == sorted(
        str((doc_id, ids_of(text))) for doc_id, text in rows
    )
    files = sorted((tmp_path / "token files").glob("*.pfor*"))
    assert len(files) > 1 and collect_rows(manifest_df, "name", "n_bytes") == [
        (f.name, f.stat().st_size) for f in files
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
        )


def test_token_ids_round_trip_with_normalizing_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    write_token_files(
        documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "token_ids"
    ) == list(enumerate(expected))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    manifest_df = write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    assert (
        manifest_df.collect() == read_token_files(spark, str(tmp_path)).collect() == []
    )


def test_sample_round_trips_at_under_two_bytes_per_token(
    spark, sample_dir, tmp_path, ids_of
):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = ids_of(row["text"])
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            )
        )
        offset += len(token_ids)
    assert (
        collect_rows(queries.token_files(spark, sample_dir, output_dir=str(tmp_path)))
        == expected
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.pfor")) < 2 * offset
