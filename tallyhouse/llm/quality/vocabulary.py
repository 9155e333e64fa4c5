"""Tokenization and token ids for the n-gram model.

A token is a run of letters and digits, a run of ASCII punctuation, or one character from U+2000 on,
which covers typographic marks and East Asian scripts. Case is preserved.

Every token has its own id, regardless of vocabulary size. The most frequent ones get sequential ids,
which only makes them cheaper to shuffle. The rest use a 48-bit hash, so tasks need no lookup table for them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from xxhash import xxh64_intdigest

from tallyhouse.llm.common.arrays import (
    from_utf8_buffers,
    iter_text_slices,
    to_utf8_buffers,
)
from tallyhouse.sources.scratch import ScratchDir

BOUNDARY_ID = 0
# The low bits of an id are its bucket. Work is partitioned by bucket, as there are far fewer buckets than words.
BUCKET_BITS = 16
NUM_BUCKETS = 2**BUCKET_BITS

_HASH_BITS = 48
_MAX_INDEXED_WORD_LENGTH = 64
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to ids.

    Attributes:
        numbered: The words with sequential ids, in id order starting from 1.
        slot_counts: The approximate number of trusted tokens in each bucket.
    """

    numbered: pa.Array
    slot_counts: np.ndarray

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return (offsets, token ids)."""
        offsets, tokens = split_tokens(texts)
        ids = (
            pc.index_in(tokens, value_set=self.numbered)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        unmatched_idx = np.flatnonzero(ids == 0)
        token_bytes = (
            tokens.take(unmatched_idx)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, token_bytes), np.uint64, len(unmatched_idx)
        )
        ids[unmatched_idx] = hashes >> 64 - _HASH_BITS | 1 << _HASH_BITS
        return offsets, ids


def learn_vocabulary(
    texts: DataFrame, most_numbered: int = NUM_BUCKETS - 1
) -> Vocabulary:
    """Count the tokens in the `text` column and assign sequential ids to the most frequent, excluding singletons."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"]):
                tokens, counts = split_tokens(text_slice)[1].value_counts().flatten()
                words = pc.if_else(
                    pc.greater(pc.binary_length(tokens), _MAX_INDEXED_WORD_LENGTH),
                    None,
                    tokens,
                )
                yield pa.record_batch({"word": words.cast(pa.string()), "n": counts})

    with ScratchDir(texts.sparkSession) as scratch:
        token_counts = texts.select("text").mapInArrow(
            count_tokens, "word string, n long"
        )
        token_counts = scratch.save(
            token_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        # There are far fewer distinct counts than words: fewer than sqrt(2 * total tokens).
        count_freqs = token_counts.filter(col("word").isNotNull()).groupBy("n").count()
        count_freqs = count_freqs.withColumn(
            "ids", F.sum("count").over(Window.orderBy(desc("n")))
        )
        count_cutoff = (
            count_freqs.filter(col("ids") > most_numbered).agg(F.max("n")).first()[0]
            or 1
        )
        word = when(col("n") > count_cutoff, col("word")).alias("word")
        entries = token_counts.groupBy(word).agg(F.sum("n").alias("n")).toArrow()

    words = entries.drop_null().sort_by([("n", "descending"), ("word", "ascending")])
    n_hashed = entries.filter(pc.field("word").is_null())["n"].to_numpy().sum()
    bucket_counts = np.full(NUM_BUCKETS, (n_hashed + 1) / NUM_BUCKETS)
    bucket_counts[1 : len(words) + 1] += words["n"].to_numpy()
    return Vocabulary(
        words["word"].combine_chunks().cast(pa.large_string()), bucket_counts
    )


def split_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the texts and return the per-text token offsets and a flat array of all tokens in order."""
    data, offsets = to_utf8_buffers(texts)
    is_visible = data > 0x20
    char_class = is_visible.view(np.uint8) + _IS_PUNCTUATION.take(data)
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = char_class[1:] != char_class[:-1]
    single_char_idx = np.flatnonzero(data >= 0xE2)
    is_run_start[
        np.concatenate(
            [
                offsets,
                single_char_idx,
                single_char_idx + 3 + (data[single_char_idx] >= 0xF0),
            ]
        )
    ] = True

    run_offsets = np.flatnonzero(is_run_start)
    is_token = is_visible[run_offsets[:-1]]
    return np.searchsorted(run_offsets[:-1][is_token], offsets), from_utf8_buffers(
        data, run_offsets
    ).filter(is_token)
