"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tallyhouse.llm.tokens import bpe, chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "\u0301",
    "'s",
    "'",
    "a",
    "Σ",
    "the",
    "1",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BpeCodec(Path(path).read_text(encoding="utf-8"))


def there_and_back(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        there_and_back(library, t) for t in texts
    ]


def test_merges_match_reference_for_short_and_long_words(library, codec):
    letters = "".join(filter(str.islower, generate_text(2, 100)))
    texts = [
        word[:length] for word in (letters, "a" * 200) for length in range(85, 110)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        there_and_back(library, text)[0] for text in texts
    ]


def test_cache_eviction_does_not_change_results(library, codec, monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 2000)
    for seed in range(5):
        assert codec.encode(pa.array([generate_text(seed, 500)])).to_pylist() == [
            there_and_back(library, generate_text(seed, 500))[0]
        ]


def test_chunk_cache_passes_full_text_to_context_dependent_function():
    cache = chunks.ChunkCache(
        lambda texts: pa.array([[len(text)] for text in texts], pa.list_(pa.int32()))
    )
    assert cache(pa.array(["one two"])).to_pylist() == [[7]]


def test_round_trip_handles_edge_case_long_and_duplicate_texts(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    result = bpe.round_trip(
        with_conflicting_columns(documents(spark, texts)).coalesce(2), path
    )
    expected = [
        (doc_id, *there_and_back(library, text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(result, "doc_id", "token_ids", "decoded") == expected
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("there_and_back(") == 1
    )
    assert bpe.round_trip(documents(spark, []), path).collect() == []


def test_encode_and_decode_work_independently(spark, path, library):
    encoded = bpe.encode(documents(spark, ["Hello, wörld", None]).coalesce(1), path)
    assert collect_rows(encoded, "token_ids") == [
        ([],),
        (there_and_back(library, "Hello, wörld")[0],),
    ]
    df = spark.createDataFrame(
        [(0, None), (1, [300, None, -5, 10**7, 160])],
        "doc_id long, token_ids array<int>",
    )
    decoded = bpe.decode(df.coalesce(1), path)
    assert collect_rows(decoded, "doc_id", "decoded") == [
        (0, ""),
        (1, library.decode([300, 160])),
    ]


def test_rejects_unsupported_tokenizer_config(spark, path, tmp_path):
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, []), tmp_path / "other.json")


def test_sample_digests_match_reference(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids, text = there_and_back(tokenizer, row["text"])
        digests = (
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4").tobytes(), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted(expected)
