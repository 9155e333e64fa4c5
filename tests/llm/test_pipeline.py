"""End-to-end tests for the corpus pipeline. The injected email address and credential are fake."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.corpus import WORD_TOKENIZER, CorpusTables, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
)

SENSITIVE_TEXT = "ann@example.org and password=a1b2c3d4e5f6a7b8c9"
COPY, NEAR_COPY, PRIVATE, JUNK, LONG = range(9000, 9005)


def run_and_collect_stages(spark, docs_df, sample_dir, work_dir):
    """Run the pipeline and return the rows of the input and of each stage's output, in storage order."""
    with_conflicting_columns(docs_df).write.parquet(str(work_dir / "documents.parquet"))
    spark.read.parquet(f"{sample_dir}/labels.parquet").write.parquet(
        str(work_dir / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(work_dir), str(work_dir / "stages"))
    table_paths = [
        work_dir / "documents.parquet",
        *(work_dir / "stages" / name for name, _ in corpus_pipeline.PIPELINE_STAGES),
    ]
    table_rows = [
        pq.read_table(sorted(path.glob("*.parquet"))).to_pylist()
        for path in table_paths
    ]
    assert result_df.count() == len(table_rows[-1])
    return table_rows


@pytest.fixture(scope="module")
def good_ids(sample_dir):
    return {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }


@pytest.fixture(scope="module")
def tables(spark, sample_dir, good_ids, tmp_path_factory):
    english_rows = (
        row for row in read_sample_rows(sample_dir, "documents") if row["lang"] == "en"
    )
    good_texts = sorted(
        {row["text"] for row in english_rows if row["doc_id"] in good_ids},
        key=len,
        reverse=True,
    )
    injected_texts = {
        COPY: good_texts[0],
        NEAR_COPY: f"{good_texts[0]} the",
        PRIVATE: " ".join(
            [*(text[300:400] for text in good_texts[:20]), SENSITIVE_TEXT]
        ),
        JUNK: "BUY$$$ NOW!!! " * 100,
        LONG: "\n".join(good_texts[10:]),
    }
    rows = [
        (doc_id, text, "en", None, len(text)) for doc_id, text in injected_texts.items()
    ]
    rows += [rows[2], *((None, text, None, None, None) for text in EDGE_CASE_TEXTS)]
    docs_df = CorpusTables(spark, sample_dir).documents
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    return run_and_collect_stages(
        spark, docs_df, sample_dir, tmp_path_factory.mktemp("corpus")
    )


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows if row["doc_id"] is not None)


def test_intermediate_stages_preserve_columns_and_passthrough_values(tables):
    for rows in tables[1:-1]:
        assert list(rows[0]) == list(tables[0][0])
        assert {
            row[column]
            for row in rows
            for column in ("kept", "size", "spans", "_key", "a.b")
        } == {"extra"}


def test_quality_filter_drops_junk_and_blank_texts_and_keeps_good_documents(
    tables, good_ids
):
    id_counts = count_doc_ids(tables[1])
    assert (
        JUNK not in id_counts and {COPY, NEAR_COPY, PRIVATE, LONG} <= id_counts.keys()
    )
    assert len(good_ids & id_counts.keys()) >= 0.98 * len(good_ids)
    assert all(row["text"].strip() for row in tables[1])


def test_deduplication_keeps_one_document_per_group(tables):
    id_counts = count_doc_ids(tables[2])
    assert [id_counts[doc_id] for doc_id in (COPY, NEAR_COPY, PRIVATE, LONG)] == [
        0,
        0,
        1,
        1,
    ]
    assert (
        len({row["text"] for row in tables[2]}) == len(tables[2]) > 0.8 * len(tables[1])
    )


def test_redacts_pii_and_leaves_other_texts_unchanged(tables):
    before, after = (
        {row["doc_id"]: row for row in rows if row["doc_id"] is not None}
        for rows in tables[2:4]
    )
    assert before.keys() == after.keys()
    assert after[PRIVATE]["text"] == before[PRIVATE]["text"].replace(
        SENSITIVE_TEXT, "[EMAIL] and password=[SECRET]"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in after.values())
    assert all(
        after[doc_id] == row
        for doc_id, row in before.items()
        if not any(map(str.isdigit, row["text"]))
    )


def test_mixing_upsamples_word_count_by_50_percent(tables):
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in tables[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    assert set(count_doc_ids(tables[4]).values()) == {1, 2}


def test_tokenizes_all_mixed_rows_in_training_order(tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [row["text"] for row in tables[4]], add_special_tokens=False
    )
    expected = [(i, row["doc_id"], encodings[i].ids) for i, row in enumerate(tables[4])]
    assert (
        sorted(
            (row["sequence_no"], row["doc_id"], row["token_ids"]) for row in tables[5]
        )
        == expected
    )
    assert tables[5][0]["decoded"] == tokenizer.decode(
        tables[5][0]["token_ids"], skip_special_tokens=False
    )


def test_all_stages_handle_empty_corpus(spark, sample_dir, tmp_path):
    assert (
        run_and_collect_stages(
            spark,
            CorpusTables(spark, sample_dir).documents.limit(0),
            sample_dir,
            tmp_path,
        )
        == [[]] * 6
    )
