"""Count tokens for a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi algorithm
then tracks only the best score and its token count at each position, so no backpointers or token
lists are needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.common.arrays import (
    unpack_list_array,
    build_list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from tallyhouse.llm.common.frames import limit_arrow_batches
from tallyhouse.llm.tokens.chunks import ChunkCache, cache_per_worker

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Unigram vocabulary of pieces and their log-probabilities.

    Attributes:
        scores: Mapping from piece to score. Pieces use literal spaces instead of `SPACE_MARK`.
        byte_fallback: Whether an unknown character counts as one token per UTF-8 byte. Otherwise each
            run of unknown characters counts as one token.
        normalizer: Optional serialized SentencePiece model used to normalize texts before counting.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str, ranked: bool = False) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Set `ranked` for a model that stores merge ranks instead of log-probabilities. Its pieces
        are then scored using Zipf's law, which approximates the original tokenizer's counts.
        """
        model_proto = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        if ranked:
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = (
                np.log(zipf_weights / zipf_weights.sum()).astype(np.float32).tolist()
            )
        else:
            scores = [model.get_score(piece_id) for piece_id in normal_ids]
        pieces = (
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in normal_ids
        )
        return cls(
            dict(zip(pieces, scores)), any(map(model.is_byte, piece_ids)), model_proto
        )


def count_tokens(docs_df: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_tokens`, the number of pieces in the most probable segmentation of each full `text`.

    Tie-breaking matches the tokenizers library's unigram model: among equal-scoring paths to a position,
    the one with the longest final piece is chosen. Scores are summed in double precision, which is exact for
    the single-precision scores in model files, so a word's count is independent of its position in the text.

    A null or empty text has 0 tokens. Each row is counted independently, including duplicates,
    in time linear in its length. No shuffle is required.
    """
    limit_arrow_batches(docs_df.sparkSession)
    get_counter = cache_per_worker(docs_df.sparkSession, TokenCounter, vocabulary)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield pa.array(get_counter().count(texts))

    return docs_df.withColumn("n_tokens", count_tokens_udf("text"))


class TokenCounter:
    """Unigram token counter for the texts processed by a task."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = vocabulary.scores
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._characters = {
            piece: score for piece, score in scores.items() if len(piece) == 1
        }
        self._longer = ahocorasick.Automaton()
        for piece, score in scores.items():
            if len(piece) > 1:
                self._longer.add_word(piece, (len(piece), score))
        self._longer.make_automaton()

        self._normalizer = None
        if vocabulary.normalizer:
            self._normalizer = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.normalizer
            )
        spans_words = any(re.search("[^ ] ", piece) for piece in scores)
        self._memo = ChunkCache(
            self._count_each, separable=" " in scores and not spans_words
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._normalizer is not None:
            normalized = map(self._normalizer.normalize, texts.to_pylist())
            texts = pa.array(
                [text.replace(SPACE_MARK, " ") for text in normalized],
                pa.large_string(),
            )
        offsets, counts = unpack_list_array(self._memo(texts))
        return np.diff(sizes_to_offsets(counts)[offsets])

    def _count_each(self, chunks: list[str]) -> pa.ListArray:
        return build_list_array(
            np.arange(len(chunks) + 1),
            np.fromiter(map(self._viterbi, chunks), np.int32, len(chunks)),
        )

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first, so a strict comparison favors the longest piece on ties.
        matches = self._longer.iter(text) if len(self._longer) else iter(())
        no_match = (-1, (0, 0.0))
        end, (length, score) = next(matches, no_match)
        best_scores, best_counts = [0.0], [0]
        prev_is_unknown = False
        for position, character in enumerate(text):
            best_score, count = -math.inf, 0
            while end == position:
                if best_scores[-length] + score > best_score:
                    best_score = best_scores[-length] + score
                    count = best_counts[-length] + 1
                end, (length, score) = next(matches, no_match)

            single_char_score = best_scores[-1] + self._characters.get(
                character, self._unknown_score
            )
            is_unknown = (
                single_char_score > best_score and character not in self._characters
            )
            if is_unknown:
                n_pieces = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not prev_is_unknown)
                )
                best_score = single_char_score
                count = best_counts[-1] + n_pieces
            elif single_char_score > best_score:
                best_score = single_char_score
                count = best_counts[-1] + 1
            prev_is_unknown = is_unknown
            best_scores.append(best_score)
            best_counts.append(count)
        return best_counts[-1]
