"""Tests for unigram token counts against the tokenizers library."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import PIECE_TOKENIZER, resolve_tokenizer_path
from tallyhouse.llm.tokens.unigram import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_TOKENIZER), ranked=True
    )


def build_reference_token_counter(vocabulary):
    """Return a token counter that segments each text in one call to the tokenizers Unigram model."""
    model = Unigram([("\U0010ffff", 0.0), *vocabulary.scores.items()], 0, False)
    normalizer = vocabulary.normalizer and sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.normalizer
    )

    def count(text):
        text = (
            normalizer.normalize(text or "").replace("▁", " ")
            if vocabulary.normalizer
            else text
        )
        tokens = model.tokenize(text)
        return sum(
            (
                len(token.value.encode())
                if vocabulary.byte_fallback and token.id == 0
                else 1
            )
            for token in tokens
        )

    return count


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("abé中 ", max_size=14), min_size=1, max_size=5),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == list(
        map(build_reference_token_counter(vocabulary), texts)
    )


def test_breaks_segmentation_ties_by_longest_final_piece():
    counter = TokenCounter(UnigramVocabulary({"a": -1.0, "b": -1.0, "ab": -2.0}))
    assert counter.count(pa.array(["ab", "abab"])).tolist() == [1, 2]


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    docs_df = with_conflicting_columns(documents(spark, texts))
    counts_df = count_tokens(docs_df.union(docs_df), vocabulary)
    expected = list(enumerate(map(build_reference_token_counter(vocabulary), texts)))
    assert collect_rows(counts_df, "doc_id", "n_tokens") == sorted(2 * expected)
    assert expected[:2] == [(0, 0), (1, 0)]
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_sample_counts_match_reference_and_approximate_sentencepiece(
    spark, sample_dir, vocabulary
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    counts = collect_by_doc_id(queries.token_counts(spark, sample_dir), "n_tokens")
    assert counts == dict(
        zip(texts, map(build_reference_token_counter(vocabulary), texts.values()))
    )
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.normalizer
    ).encode(list(texts.values()))
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.03
    )
