"""Byte-pair encoding (BPE) and decoding that match the output of the tokenizers library.

The library is used only for normalization and pre-tokenization, which depend on its own Unicode
tables. Merging and decoding are implemented here, vectorized over batches. No shuffle is required.

Each row is processed independently, including duplicates and arbitrarily long texts. A null text is
treated as empty and produces no tokens; a null or empty ID array decodes to an empty string.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from tokenizers import Tokenizer

from tallyhouse.llm.common.arrays import (
    iter_bounded_ranges,
    unpack_list_array,
    build_list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from tallyhouse.llm.common.frames import limit_arrow_batches
from tallyhouse.llm.tokens.chunks import ChunkCache, cache_per_worker
from tallyhouse.llm.tokens.ids import ids_column, ids_type
from tallyhouse.llm.tokens.merges import MergeTable

IDS_PER_SLICE = 1_000_000

# Unsupported tokenizer options that would affect the output.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs_df: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Tokenize `text` into a `token_ids` column without adding special tokens, truncating or padding.

    If `packed` is set, the IDs are stored as binary (little-endian uint32) instead of an array.
    """
    get_codec = _get_codec_factory(docs_df, tokenizer_path)

    @arrow_udf(ids_type(packed))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield ids_column(get_codec().encode(texts), packed)

    return docs_df.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the `token_ids` array into `decoded`, keeping special tokens and skipping null or unknown IDs."""
    get_codec = _get_codec_factory(df, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start, stop in iter_bounded_ranges(
                unpack_list_array(ids)[0], IDS_PER_SLICE
            ):
                yield get_codec().decode(ids[start:stop])

    return df.withColumn("decoded", decode_udf(array_compact("token_ids")))


def round_trip(
    docs_df: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `token_ids` and `decoded` (the text a model would see)."""
    get_codec = _get_codec_factory(docs_df, tokenizer_path)
    field_names = ["n_tokens", "token_ids", "decoded"]

    @arrow_udf(f"n_tokens long, token_ids {ids_type(packed)}, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                ids = get_codec().encode(texts)
                fields = [
                    ids.value_lengths().cast(pa.int64()),
                    ids_column(ids, packed),
                    get_codec().decode(ids),
                ]
                yield pa.StructArray.from_arrays(fields, field_names)

    result = round_trip_udf("text")
    return docs_df.withColumns({name: result[name] for name in field_names})


def _get_codec_factory(df: DataFrame, tokenizer_path: str) -> Callable[[], BpeCodec]:
    content = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(content)
    if config["model"]["type"] != "BPE" or (
        config["decoder"] and config["decoder"]["type"] != "ByteLevel"
    ):
        raise ValueError(
            f"{tokenizer_path} must hold a BPE model with a byte-level decoder or none"
        )
    unsupported = [name for name in _MODEL_OPTIONS if config["model"].get(name)]
    unsupported += [
        name
        for name in _ADDED_TOKEN_OPTIONS
        if any(token[name] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"{tokenizer_path} uses options that aren't supported: {', '.join(unsupported)}"
        )
    limit_arrow_batches(df.sparkSession)
    return cache_per_worker(df.sparkSession, BpeCodec, content)


class BpeCodec:
    """BPE encoder and decoder for a task's batches, built from the JSON content of a tokenizer file."""

    def __init__(self, content: str):
        config = json.loads(content)
        model = config["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in pairs]
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        preprocessor_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

        self._byte_level = config["decoder"] is not None
        to_bytes = _make_byte_decoder() if self._byte_level else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (self._ids | self._added).items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )
        self._is_token = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._memo = ChunkCache(self._encode_each)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        return self._memo(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs. Tokens are joined with spaces if no decoder is configured."""
        offsets, values = unpack_list_array(ids)
        # Out-of-range IDs are clipped to the null sentinel at the end of the lookup table.
        in_vocab = self._is_token[np.clip(values, -1, len(self._is_token) - 1)]
        tokens = build_list_array(
            sizes_to_offsets(in_vocab)[offsets], self._spellings.take(values[in_vocab])
        )
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _encode_each(self, chunks: list[str]) -> pa.ListArray:
        words = []
        chunk_offsets = [0]
        added_token_ids = {}
        for chunk in chunks:
            for i, part in enumerate(self._added_pattern.split(chunk)):
                if i % 2:
                    # Treat an added token as a single-symbol word, using a placeholder space until IDs are assigned.
                    added_token_ids[len(words)] = self._added[part]
                    words.append(" ")
                elif part:
                    words += self._words(part)
            chunk_offsets.append(len(words))

        offsets, symbols = self._symbols(words)
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        in_vocab = symbols >= 0
        offsets, ids = self._merges.apply(
            sizes_to_offsets(in_vocab)[offsets], symbols[in_vocab]
        )
        return build_list_array(offsets[chunk_offsets], ids)

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and per-character token IDs, using -1 for out-of-vocabulary characters."""
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        dict_array = pa.array(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ).dictionary_encode()
        characters = list(map(chr, dict_array.dictionary.to_pylist()))
        indices = dict_array.indices.to_numpy()
        char_ids, word_end_ids = (
            np.array(
                [self._ids.get(character + suffix, -1) for character in characters],
                np.int32,
            )
            for suffix in ("", self._word_end)
        )
        symbols = char_ids[indices]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = word_end_ids[indices[word_ends]]
        return offsets, symbols


def _make_byte_decoder() -> Callable[[str], bytes]:
    """Build a byte-level alphabet decoder. Printable bytes map to themselves, the rest to U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    byte_map = {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }
    return lambda token: (
        bytes(map(byte_map.get, token))
        if set(token) <= byte_map.keys()
        else token.encode()
    )
