"""Tests for the sharded Kneser-Ney model against a reference implementation, and for the perplexity classifier."""

import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.quality import ngrams
from tallyhouse.llm.quality.packets import pack, unpack
from tallyhouse.llm.quality.perplexity import classify_by_perplexity
from tallyhouse.llm.quality.vocabulary import (
    NUM_BUCKETS,
    learn_vocabulary,
    split_tokens,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows


def extract_trigrams(tokens):
    padded = [0, 0, *tokens, 0]
    return list(zip(padded, padded[1:], padded[2:]))


def build_reference_model(tokenized_texts, vocab_size):
    """Return a dictionary-based Kneser-Ney function giving the probability of an n-gram's last word in its context."""
    counts = {
        3: Counter(
            trigram
            for tokens in tokenized_texts
            for trigram in extract_trigrams(tokens)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    successors, discounts = defaultdict(dict), {}
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        discounts[order] = [
            0,
            *(
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
                if n[1]
            ),
        ]
        if len(discounts[order]) == 1:
            discounts[order] = [0, 0.5, 1, 1.5]
        for ngram, count in ngram_counts.items():
            successors[ngram[:-1]][ngram[-1]] = (
                count - discounts[order][min(count, 3)],
                count,
            )
    context_totals = {
        context: np.sum(list(word_counts.values()), axis=0)
        for context, word_counts in successors.items()
    }

    def compute_probability(ngram):
        lower_order_prob = (
            compute_probability(ngram[1:]) if len(ngram) > 1 else 1 / vocab_size
        )
        if ngram[:-1] not in successors:
            return lower_order_prob
        discounted_total, total = context_totals[ngram[:-1]]
        return (
            successors[ngram[:-1]].get(ngram[-1], [0])[0]
            + (total - discounted_total) * lower_order_prob
        ) / total

    return compute_probability


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**63 - 1),
        )
    )
)
def test_pack_unpack_round_trip(records):
    routes, *columns = np.array(records, np.int64).reshape(-1, 3).T
    packets = unpack([pack(routes, 7, *columns)])
    restored = [
        (packet.route, *record) for packet in packets for record in zip(*packet.columns)
    ]
    assert restored == sorted(records, key=lambda record: record[0])


def test_splits_text_into_words_punctuation_runs_and_single_wide_characters():
    offsets, tokens = split_tokens(
        pa.array(["Über x2, it's—ok!!\n", "", "a中文😀b", "c"])
    )
    assert tokens.to_pylist() == [
        "Über",
        "x2",
        ",",
        "it",
        "'",
        "s",
        "—",
        "ok",
        "!!",
        "a",
        "中",
        "文",
        "😀",
        "b",
        "c",
    ]
    assert offsets.tolist() == [0, 9, 9, 14, 15]


def test_large_vocabulary_preserves_per_word_contexts(spark):
    common_words, rare_words = (
        [f"{prefix}{n}" for n in range(10_000, 60_000)] for prefix in "cr"
    )
    model = ngrams.train_ngram_model(
        documents(spark, [" ".join(common_words)] * 3 + [" ".join(rare_words)] * 2)
    )
    assert len(model.vocabulary.numbered) < NUM_BUCKETS < len(common_words + rare_words)

    texts = [
        " ".join(rare_words[:500]),
        " ".join(rare_words[500:0:-1]),
        " ".join(rare_words[:500]).replace("r", "u"),
    ]
    scores_df = ngrams.score_texts(
        documents(spark, texts).withColumnRenamed("doc_id", "key"), model
    )
    (_, seen_perplexity), (_, reversed_perplexity), (_, unseen_perplexity) = (
        collect_rows(scores_df, "key", "perplexity")
    )
    assert seen_perplexity < 2 and min(reversed_perplexity, unseen_perplexity) > len(
        common_words + rare_words
    )


@pytest.mark.parametrize(("most_numbered", "passes"), [(NUM_BUCKETS - 1, 1), (20, 3)])
def test_sharded_scores_match_reference_model(
    spark, monkeypatch, most_numbered, passes
):
    monkeypatch.setattr(ngrams, "_MOST_PER_TASK", 1000)
    monkeypatch.setattr(
        ngrams,
        "learn_vocabulary",
        partial(learn_vocabulary, most_numbered=most_numbered),
    )
    train_texts = [generate_text(seed, 200, vocabulary=3000) for seed in range(60)] + [
        "ka ka ka lo ka " * 500
    ]
    eval_texts = [
        *EDGE_CASE_TEXTS,
        train_texts[0],
        generate_text(100, 20_000, vocabulary=5000),
        *(f"ka ka {n}" for n in range(3000)),
    ]
    model = ngrams.train_ngram_model(documents(spark, train_texts))
    assert (
        len(model.sharding) > 10
        and (model.sharding.word_reach() > np.arange(len(model.sharding))).any()
    )

    def tokenize(text):
        return split_tokens(pa.array([text or ""]))[1].to_pylist()

    vocabulary = {0, "any unseen word"}.union(*map(tokenize, train_texts))
    compute_probability = build_reference_model(
        list(map(tokenize, train_texts)), len(vocabulary)
    )
    assert sum(
        compute_probability(("ka", "lo", word)) for word in vocabulary
    ) == pytest.approx(1)

    scores = collect_rows(
        ngrams.score_texts(
            documents(spark, eval_texts).withColumnRenamed("doc_id", "key"),
            model,
            passes,
        )
    )
    assert len(scores) == len(eval_texts)
    for (_, n_tokens, perplexity, diversity), text in zip(scores, eval_texts):
        trigrams = extract_trigrams(tokenize(text))
        neg_log_probs = [
            -math.log(compute_probability(trigram)) for trigram in trigrams
        ]
        assert (n_tokens, diversity) == (
            len(trigrams),
            len(set(trigrams)) / len(trigrams),
        )
        assert perplexity == pytest.approx(math.exp(np.mean(neg_log_probs)), rel=2e-4)


def test_classifier_accuracy_on_holdout_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    trusted_ids = [
        doc_id for doc_id, is_good in labels.items() if is_good and doc_id % 4
    ]
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    kept_by_id = collect_by_doc_id(
        classify_by_perplexity(
            docs_df, spark.createDataFrame(zip(trusted_ids), "doc_id long")
        ),
        "kept",
    )
    holdout_ids = labels.keys() - set(trusted_ids)
    assert (
        np.mean([kept_by_id[doc_id] for doc_id in holdout_ids if labels[doc_id]])
        >= 0.95
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id in holdout_ids if not labels[doc_id]])
        <= 0.15
    )


def test_sample_has_one_cutoff_per_language(spark, sample_dir):
    verdicts_df = queries.perplexity_verdicts(spark, sample_dir)
    cutoffs = collect_rows(verdicts_df, "lang", "max_perplexity")
    assert len(cutoffs) == len(read_sample_rows(sample_dir, "documents"))
    assert (
        len(set(cutoffs)) == len(dict(cutoffs)) and len(set(dict(cutoffs).values())) > 1
    )


def test_classifies_edge_case_long_and_duplicate_rows(spark, as_if_large):
    letters = random.Random(0).choices("qxzjvwy   ", k=900)
    good_text = generate_text(900, 150)
    gibberish = "".join(letters)
    cases = [
        (-1, None, "en", False),
        (-2, " \n", "en", False),
        (-3, gibberish, "en", False),
        (-4, "ka lo " * 200, "en", False),
        (-5, gibberish, None, False),
        (-6, gibberish, "unknown", True),
        (-7, good_text, "en", True),
        (-7, good_text, "en", True),
        (-8, generate_text(901, 60_000), "en", True),
        (-9, "Ka lo Zanzibar.", "en", True),
        (None, good_text, None, True),
        (None, gibberish, "en", False),
    ]
    trusted_rows = [
        (n, generate_text(n, 150), "en" if n % 2 else None, "keep") for n in range(300)
    ]
    rows = trusted_rows + [
        (*case, "keep" if should_keep else "reject") for *case, should_keep in cases
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    trusted_ids_df = spark.createDataFrame(
        [*zip(range(300)), (1,), (None,), (-1,)], "doc_id long"
    )
    verdicts = classify_by_perplexity(docs_df, trusted_ids_df).collect()
    assert len(verdicts) == len(rows)
    assert [row.doc_id for row in verdicts if row.kept != (row.source == "keep")] == []
    assert len({row.perplexity for row in verdicts if row.text == good_text}) == 1
    assert {row["_key"] for row in verdicts} == {"extra"}


def test_keeps_all_non_blank_documents_when_trusted_set_is_empty(spark):
    empty_ids_df = spark.createDataFrame([], "doc_id long")
    assert collect_by_doc_id(
        classify_by_perplexity(documents(spark, ["some text", None]), empty_ids_df),
        "kept",
    ) == {0: True, 1: False}
    assert classify_by_perplexity(documents(spark, []), empty_ids_df).collect() == []
