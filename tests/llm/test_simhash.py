"""Tests for SimHash near-duplicate grouping against a brute-force pairwise baseline."""

import random
import re
import string
from functools import partial
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.dedup import pigeonring, simhash
from tallyhouse.llm.dedup.components import components
from tallyhouse.llm.dedup.pigeonring import PigeonRing, spanning_links
from tallyhouse.llm.dedup.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.sources.scratch import ScratchDir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def compute_reference_components(rows):
    """Return (doc_id, fingerprint, component_id) for each row by comparing all pairs."""
    nodes = [(doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows]
    edges = [
        (a, b) for a, b in combinations(set(nodes), 2) if (a[1] ^ b[1]).bit_count() <= 4
    ]
    component_by_node = find_connected_components(nodes, edges)
    return [
        (
            *node,
            min(
                (
                    member_id
                    for member_id, _ in component_by_node[node]
                    if member_id is not None
                ),
                default=None,
            ),
        )
        for node in nodes
    ]


def make_edge_case_rows():
    base_text = generate_text(1, 600)
    near_duplicates = [
        (100 + i, f"{base_text} {generate_text(i, 1)}") for i in range(30)
    ]
    exact_duplicates = [(200 + i, generate_text(2, 40)) for i in range(60)]
    null_id_rows = [
        (None, generate_text(3, 40)),
        (None, generate_text(3, 40)),
        (None, generate_text(4, 40)),
        (None, base_text),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (5, "other"),
        (50, generate_text(5, 40_000)),
        *near_duplicates,
        *exact_duplicates,
        *null_id_rows,
    ]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the rows passed to comparison tasks."""
    counter = spark.sparkContext.accumulator(0)
    original_link_cells = pigeonring._link_cells

    def count_and_link_cells(rows, *args):
        counter.add(len(rows))
        return original_link_cells(rows, *args)

    monkeypatch.setattr(pigeonring, "_link_cells", count_and_link_cells)
    return counter


@pytest.mark.parametrize(
    "distance, length", [(0, 1), (1, 2), (3, 2), (4, 1), (4, 2), (4, 3)]
)
def test_pairs_within_hamming_distance_share_key_satisfying_all_chain_thresholds(
    distance, length
):
    ring = PigeonRing(distance)
    bit_combinations = (
        flipped_bits
        for count in range(distance + 1)
        for flipped_bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in flipped_bits) for flipped_bits in bit_combinations],
        np.uint64,
    )
    for start, mask in ring.key_masks(length):
        is_match = differences & np.uint64(mask) == 0
        for masks, threshold in ring.chain_masks():
            is_match &= np.bitwise_count(differences & masks[start]) <= threshold
        differences = differences[~is_match]
    assert not len(differences)


def test_key_length_increases_with_corpus_size():
    key_bits = [
        min(mask.bit_count() for _, mask in PigeonRing(4).keys_for(count))
        for count in (10**6, 10**10, 10**12)
    ]
    assert key_bits == sorted(set(key_bits)) and key_bits[0] > 20


def test_preserves_connectivity_with_skewed_buckets_and_long_chains(spark, as_if_large):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    chain_node = rng.getrandbits(63)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(24), 4)) for _ in range(300)
    }
    for _ in range(200):
        chain_node ^= sum(
            1 << bit for bit in rng.sample(range(63), rng.choice([4] * 30 + [5]))
        )
        fingerprints.add(chain_node)
    expected = find_connected_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4],
    )

    with ScratchDir(spark) as scratch:
        fingerprints_df = spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        )
        edges_df = spanning_links(
            fingerprints_df, PigeonRing(4), scratch, bucket_rows=50
        )
        roots = components(edges_df, scratch, links_per_piece=150).collect()
    assert find_connected_components(fingerprints, roots) == expected
    assert len({root for _, root in roots}) == len(
        {component for component in expected.values() if len(component) > 1}
    )


def test_large_near_duplicate_cluster_avoids_pairwise_block_comparison(spark, compared):
    centre = random.Random(2).getrandbits(63)
    near_duplicates = {centre ^ flip_mask for flip_mask in range(2000)}
    outlier = centre ^ 0b11111 << 58
    with ScratchDir(spark) as scratch:
        fingerprints_df = spark.createDataFrame(
            zip([*near_duplicates, outlier]), "fingerprint long"
        )
        roots = dict(
            components(
                spanning_links(fingerprints_df, PigeonRing(4), scratch, bucket_rows=50),
                scratch,
            ).collect()
        )
    assert set(roots) == near_duplicates and len(set(roots.values())) == 1
    assert (
        0
        < compared.value
        <= 2 * len(near_duplicates) * len(PigeonRing(4).keys_for(len(near_duplicates)))
    )


def test_finds_cross_block_edges_in_skewed_buckets(spark):
    rng = random.Random(3)
    fingerprints = {
        sum(rng.getrandbits(1) << bit for bit in range(0, 63, 3)) for _ in range(250)
    }
    expected = find_connected_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4],
    )

    with ScratchDir(spark) as scratch:
        fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
        edges = spanning_links(
            fingerprints_df, PigeonRing(4), scratch, bucket_rows=1
        ).collect()
    assert find_connected_components(fingerprints, edges) == expected


def test_groups_edge_case_long_and_duplicate_rows(spark, as_if_large):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), "doc_id long, text string")
    )
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in find_near_duplicate_groups(
            docs_df
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        compute_reference_components(make_edge_case_rows()), key=str
    )
    assert {
        component_id for doc_id, _, component_id in actual if doc_id and doc_id >= 100
    } == {100, 200}


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [
        (None, generate_text(3, 40)),
        (None, generate_text(4, 40)),
        (0, None),
        *list(enumerate(EDGE_CASE_TEXTS))[4:],
        (5, "other"),
    ]
    expected += [row for row in make_edge_case_rows() if row[0] in (50, 100, 200)]
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplicating_large_cluster_compares_bounded_rows_per_fingerprint(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(
        simhash, "spanning_links", partial(spanning_links, bucket_rows=10)
    )
    base_text = generate_text(1, 1200)
    rows = [(i, f"{base_text} {generate_text(i + 2, 20)}") for i in range(1500)]
    expected = compute_reference_components(rows)

    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )

    assert collect_rows(deduplicated_df, "doc_id") == sorted(
        {(component_id,) for _, _, component_id in expected}
    )
    distinct_count = len({fingerprint for _, fingerprint, _ in expected})
    assert (
        0
        < compared.value
        <= 3 * distinct_count * len(PigeonRing(4).keys_for(distinct_count))
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_reference(spark, sample_dir):
    expected = compute_reference_components(
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    )
    assert collect_rows(queries.simhash_groups(spark, sample_dir)) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
