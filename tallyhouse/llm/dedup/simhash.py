"""Group documents whose SimHash fingerprints are within a small Hamming distance.

Text is read once and never shuffled. Fingerprints are deduplicated before the search, so any number of
exact duplicates costs no more than one document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from tallyhouse.llm.common.frames import (
    join_lookup,
    limit_arrow_batches,
    make_unique_column_name,
)
from tallyhouse.llm.dedup.components import components
from tallyhouse.llm.dedup.pigeonring import FINGERPRINT_BITS, PigeonRing, spanning_links
from tallyhouse.sources.scratch import ScratchDir, checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. Each run of `shingle_words`
    words, joined by spaces, is hashed with XXH64, duplicates included; a shorter text is one shingle. A bit
    is set if it is set in more than half of the hashes. A null text or one without words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(values, pa.int64())

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is the
    smallest doc_id in the connected component. All texts without words form one group. A row with a null
    or duplicate id is grouped by its own text like any other; a group with only null ids has a null `component_id`.
    """
    limit_arrow_batches(docs.sparkSession)
    with ScratchDir(docs.sparkSession) as scratch:
        fingerprints = scratch.save(
            docs.select(
                "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
            )
        )
        distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
        fingerprint_roots = _with_component_roots(
            scratch.save(distinct_fingerprints), max_distance, scratch
        )
        # Most documents are singletons and need no lookup entry.
        duplicates = scratch.save(
            fingerprint_roots.filter(col("linked") | (col("rows") > 1))
        )
        component_ids = scratch.save(
            duplicates.groupBy("root").agg(F.min("first").alias("component_id"))
        )
        component_lookup = join_lookup(
            duplicates, component_ids, col("root"), spread_by=col("fingerprint")
        )
        component_lookup = scratch.save(
            component_lookup.select("fingerprint", "component_id")
        )
        doc_components = join_lookup(
            fingerprints, component_lookup, col("fingerprint"), spread_by=col("doc_id")
        )
        return checkpoint(
            doc_components.withColumn(
                "component_id", coalesce("component_id", "doc_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by text
    hash, and exact duplicate rows are kept once.
    """
    limit_arrow_batches(docs.sparkSession)
    row_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    count_col = make_unique_column_name(docs, "repeats")
    row_key_col = make_unique_column_name(docs, "identity")
    with ScratchDir(docs.sparkSession) as scratch:
        fingerprints = docs.select(
            row_key.alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
        key_counts = fingerprints.groupBy("fingerprint", "identity").agg(
            count("*").alias(count_col)
        )
        distinct_fingerprints = scratch.save(
            key_counts.groupBy("fingerprint").agg(
                F.min(struct("identity", count_col)).alias("first")
            )
        )
        representatives = (
            _with_component_roots(distinct_fingerprints, max_distance, scratch)
            .groupBy("root")
            .agg(F.min("first").alias("first"))
        )
        keys_to_keep = checkpoint(representatives.select("first.*"))

    unique_docs = join_lookup(
        docs, keys_to_keep.filter(col(count_col) == 1).drop(count_col), row_key, "semi"
    )
    duplicate_keys = keys_to_keep.filter(col(count_col) > 1).drop(count_col)
    if duplicate_keys.isEmpty():
        return unique_docs
    deduped_docs = (
        join_lookup(docs, duplicate_keys, row_key, "semi")
        .withColumn(row_key_col, row_key)
        .dropDuplicates([row_key_col])
    )
    return unique_docs.union(deduped_docs.drop(row_key_col))


def _with_component_roots(
    distinct_fingerprints: DataFrame, max_distance: int, scratch: ScratchDir
) -> DataFrame:
    """Add `linked`, whether a fingerprint has a near duplicate, and `root`, which identifies its component."""
    roots = components(
        spanning_links(distinct_fingerprints, PigeonRing(max_distance), scratch),
        scratch,
    )
    fingerprint_roots = join_lookup(distinct_fingerprints, roots, col("fingerprint"))
    return fingerprint_roots.withColumns(
        {"linked": col("root").isNotNull(), "root": coalesce("root", "fingerprint")}
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
