"""A trigram language model with interpolated modified Kneser-Ney smoothing, sharded over the cluster.

All counts needed to score the trigram (a, b, c) are keyed by its middle word b: the trigrams starting
with (a, b), the bigrams starting with b, and b's own count. Counts are therefore range-partitioned by
(b, a), and a single join matches a corpus's trigrams with the counts of all orders. A frequent b spans
several shards, and its bigrams are replicated to each. Trigrams are stored as id columns in the same
order: middle, first, word.

Neither the vocabulary nor the counts are pruned, and n-gram counts are never broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.common.arrays import sizes_to_offsets, sum_by_key, iter_text_slices
from tallyhouse.llm.common.frames import limit_arrow_batches, releasing_shuffles
from tallyhouse.llm.quality.packets import (
    PACKET_SCHEMA,
    Records,
    shuffle_by_route,
    pack,
    sum_batches_by_key,
    unpack,
)
from tallyhouse.llm.quality.smoothing import (
    BIGRAMS,
    ORDERS,
    TRIGRAMS,
    UNIGRAMS,
    Shard,
    SmoothingParams,
)
from tallyhouse.llm.quality.vocabulary import (
    BOUNDARY_ID,
    BUCKET_BITS,
    NUM_BUCKETS,
    Vocabulary,
    learn_vocabulary,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

# Log-probabilities are summed in fixed point at this resolution, so results don't depend on summation order.
NATS_PER_UNIT = 2.0**-12

_REQUESTS, _SCORES = TRIGRAMS + 1, TRIGRAMS + 2
_COLUMNS = {UNIGRAMS: 2, BIGRAMS: 4, TRIGRAMS: 4}
_SLOT_MASK = NUM_BUCKETS - 1
_FEWEST_PER_TASK = 100_000
_MOST_PER_TASK = 4_000_000
_ROW_BITS = 15
_SLICE_ROWS = 2**_ROW_BITS
_LOAD_SAMPLE_FRACTION = 0.02
_FREQUENCY_BINS = range(1, 6)


@dataclass(frozen=True)
class Sharding:
    """Range partitioning of the (b, a) buckets into shards with roughly equal trigram counts.

    `bounds` holds the lower bound of every shard except the first.
    """

    bounds: np.ndarray

    @classmethod
    def even(cls, bucket_counts: np.ndarray, num_shards: int) -> Sharding:
        """Estimate balanced ranges from the bucket counts, assuming adjacent words are independent."""
        shares = bucket_counts / bucket_counts.sum()
        cdf = np.cumsum(shares)
        quantiles = np.arange(1, num_shards) / num_shards
        middle = np.searchsorted(cdf, quantiles)
        first = np.searchsorted(
            cdf[:-1], 1 - (cdf[middle] - quantiles) / shares[middle]
        )
        is_hot_bucket = shares[middle] * num_shards > 0.25
        return cls(np.unique(middle << BUCKET_BITS | first * is_hot_bucket))

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def of_contexts(self, middle: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Return the shard that holds each context's trigrams."""
        return np.searchsorted(
            self.bounds,
            (middle & _SLOT_MASK) << BUCKET_BITS | first & _SLOT_MASK,
            "right",
        )

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """Return the first shard for each middle word, which stores that word's lower-order counts."""
        return np.searchsorted(
            self.bounds, (words & _SLOT_MASK) << BUCKET_BITS, "right"
        )

    def word_reach(self) -> np.ndarray:
        """Return, for each shard, the last shard that needs any of its lower-order counts."""
        last_keys = np.append(self.bounds - 1, NUM_BUCKETS**2 - 1)
        shards = np.arange(len(self))
        last_shards = np.searchsorted(self.bounds, last_keys | _SLOT_MASK, "right")
        return np.where(
            self.of_words(last_keys >> BUCKET_BITS) == shards, last_shards, shards
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model. `counts` stores each `Shard`'s columns as packets, with the n-gram order as `kind`."""

    vocabulary: Vocabulary
    sharding: Sharding
    counts: DataFrame
    smoothing: SmoothingParams


def train_ngram_model(texts: DataFrame) -> NgramModel:
    """Train on every trigram in `text`, padding each text with two boundary tokens before and one after."""
    spark = texts.sparkSession
    limit_arrow_batches(spark)
    with releasing_shuffles(spark):
        vocabulary = learn_vocabulary(texts)
        sharding = Sharding.even(
            vocabulary.slot_counts,
            _choose_num_partitions(spark, vocabulary.slot_counts.sum()),
        )
        trigrams = checkpoint(_count_trigrams(texts, vocabulary, sharding))
        counts = trigrams.union(checkpoint(_count_continuations(trigrams, sharding)))
        histogram = (
            counts.mapInArrow(
                _compute_counts_of_counts, "kind long, times long, n long"
            )
            .groupBy("kind", "times")
            .sum("n")
        )
        bin_counts = {(order, freq): n for order, freq, n in histogram.collect()}
    smoothing = SmoothingParams.estimate(
        {
            order: [bin_counts.get((order, freq), 0) for freq in _FREQUENCY_BINS]
            for order in ORDERS
        }
    )
    return NgramModel(vocabulary, sharding, counts, smoothing)


def score_texts(texts: DataFrame, model: NgramModel, max_passes: int = 4) -> DataFrame:
    """Compute (key, n_tokens, perplexity, diversity) for rows with a non-null long `key` and a `text`.

    The token count includes each text's end boundary, and `diversity` is the number of distinct
    trigrams per token. Rows with the same key are aggregated. Each text's trigrams are counted before
    the shuffle, and each shard returns one partial sum per text.

    Args:
        max_passes: Maximum number of passes to split scoring into. Each pass's shuffle files are freed
            before the next. More passes use less disk but rescan the input. Scores are unaffected.
    """
    spark = texts.sparkSession
    vocabulary = model.vocabulary
    sharding = model.sharding
    limit_arrow_batches(spark)
    loads = _loads(texts, vocabulary, sharding)
    num_passes = min(max_passes, math.ceil(loads.sum() / _MOST_PER_TASK))
    # Allocate tasks in proportion to shard load, so skew from very common phrases is spread over many tasks.
    tasks_per_shard = np.maximum(
        1,
        np.rint(
            _choose_num_partitions(spark, loads.sum() / num_passes)
            * loads
            / loads.sum()
        ),
    ).astype(np.int64)
    task_offsets = sizes_to_offsets(tasks_per_shard)
    num_tasks = int(tasks_per_shard.sum())

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, middle, first, word, counts in _count_trigrams_per_text(
            batches, vocabulary
        ):
            shard = sharding.of_contexts(middle, first)
            route = task_offsets[shard] + (
                _hash_rows([keys], 32) * tasks_per_shard[shard] >> 32
            )
            yield pack(route, _REQUESTS, keys, middle, first, word, counts)

    counts = _replicate_counts_to_tasks(model, task_offsets)

    def run_pass(pass_index: int) -> DataFrame:
        pass_texts = texts.filter(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        requests = pass_texts.select("key", "text").mapInArrow(
            build_requests, PACKET_SCHEMA
        )
        partial_scores = shuffle_by_route(
            counts.unionByName(requests),
            num_tasks,
            _make_shard_scorer(model.smoothing, num_tasks),
        )
        return checkpoint(
            shuffle_by_route(
                partial_scores,
                num_tasks,
                _sum_partial_scores,
                "key long, units long, n_tokens long, different long",
            )
        )

    with releasing_shuffles(spark):
        sums = reduce(DataFrame.union, map(run_pass, range(num_passes)))
    perplexity = exp(col("units") * NATS_PER_UNIT / col("n_tokens"))
    diversity = col("different") / col("n_tokens")
    return sums.select(
        "key", "n_tokens", perplexity.alias("perplexity"), diversity.alias("diversity")
    )


def _count_trigrams(
    texts: DataFrame, vocabulary: Vocabulary, sharding: Sharding
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"]):
                trigrams = _trigrams(*vocabulary.ids(text_slice))
                aggregated = _sum_ngrams(*trigrams, np.ones_like(trigrams[0]))
                yield pack(sharding.of_contexts(*aggregated[:2]), TRIGRAMS, *aggregated)

    def merge_counts(route: int, pieces: Iterator[Records]) -> Iterator[pa.RecordBatch]:
        aggregated = sum_batches_by_key(
            (chunk.columns for chunk in pieces), _sum_ngrams
        )
        yield pack(np.full(len(aggregated[0]), route), TRIGRAMS, *aggregated)

    return shuffle_by_route(
        texts.select("text").mapInArrow(count_partition, PACKET_SCHEMA),
        len(sharding),
        merge_counts,
    )


def _count_continuations(trigrams: DataFrame, sharding: Sharding) -> DataFrame:
    """Compute continuation counts: the number of distinct words preceding each bigram and unigram.

    Bigrams are partitioned by their last word for aggregation, so that word's count can be attached
    to each bigram before it is routed to its own shard.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for middle, _, word, _ in (chunk.columns for chunk in unpack(batches)):
            aggregated = _sum_ngrams(word, middle, np.ones_like(word))
            yield pack(sharding.of_words(aggregated[0]), BIGRAMS, *aggregated)

    def merge_counts(route: int, pieces: Iterator[Records]) -> Iterator[pa.RecordBatch]:
        word, middle, counts = sum_batches_by_key(
            (chunk.columns for chunk in pieces), _sum_ngrams
        )
        words, unigram_counts = np.unique(word, return_counts=True)
        yield pack(np.full(len(words), route), UNIGRAMS, words, unigram_counts)
        order = np.argsort(middle, kind="stable")
        bigrams = [
            column[order]
            for column in (
                middle,
                word,
                counts,
                np.repeat(unigram_counts, unigram_counts),
            )
        ]
        yield pack(sharding.of_words(bigrams[0]), BIGRAMS, *bigrams)

    return shuffle_by_route(
        trigrams.mapInArrow(count_partition, PACKET_SCHEMA), len(sharding), merge_counts
    )


def _compute_counts_of_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, order, columns in unpack(batches):
        bin_counts = np.bincount(
            np.minimum(columns[order], _FREQUENCY_BINS[-1]),
            minlength=_FREQUENCY_BINS.stop,
        )[1:]
        yield pa.record_batch(
            {
                "kind": [order] * len(bin_counts),
                "times": list(_FREQUENCY_BINS),
                "n": bin_counts,
            }
        )


def _replicate_counts_to_tasks(
    model: NgramModel, task_offsets: np.ndarray
) -> DataFrame:
    """Replicate the model's packets to every task that needs them, via a routing table with three rows per shard."""
    shards = range(len(model.sharding))
    last_shards = model.sharding.word_reach()
    task_ranges = [
        {
            "route": shard,
            "kind": order,
            "first": int(task_offsets[shard]),
            "last": int(task_offsets[last_shard + 1]) - 1,
        }
        for order in ORDERS
        for shard, last_shard in enumerate(shards if order == TRIGRAMS else last_shards)
    ]
    task_ranges = model.counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(task_ranges)
    )
    counts = model.counts.join(broadcast(task_ranges), ["route", "kind"])
    return counts.withColumn(
        "route", explode(sequence("first", "last").cast("array<int>"))
    ).drop("first", "last")


def _make_shard_scorer(
    smoothing: SmoothingParams, num_tasks: int
) -> Callable[[int, Iterator[Records]], Iterator[pa.RecordBatch]]:
    """Build the per-task join, which loads the shard's counts (sorted first) and then streams the requests."""

    def score_requests(_: int, pieces: Iterator[Records]) -> Iterator[pa.RecordBatch]:
        buffers = {
            order: [np.empty((width, 0), np.int64)] for order, width in _COLUMNS.items()
        }
        shard = None
        for chunk in pieces:
            if chunk.kind != _REQUESTS:
                buffers[chunk.kind].append(chunk.columns)
                continue
            shard = shard or Shard(
                *(np.hstack(buffers.pop(order)) for order in ORDERS), smoothing
            )
            keys, *trigrams, counts = chunk.columns
            units = np.rint(shard.surprise(*trigrams) / NATS_PER_UNIT).astype(np.int64)
            keys, *sums = sum_by_key(keys, units * counts, counts, np.ones_like(counts))
            # A shard's partial surprisal for a text can be negative, but packets store unsigned values.
            positive = np.maximum(sums[0], 0)
            negative = np.maximum(-sums[0], 0)
            yield pack(
                _hash_rows([keys], 32) * num_tasks >> 32,
                _SCORES,
                keys,
                positive,
                negative,
                *sums[1:],
            )

    return score_requests


def _sum_partial_scores(_: int, pieces: Iterator[Records]) -> Iterator[pa.RecordBatch]:
    keys, positive, negative, n_tokens, n_distinct = sum_batches_by_key(
        chunk.columns for chunk in pieces
    )
    yield pa.record_batch(
        {
            "key": keys,
            "units": positive - negative,
            "n_tokens": n_tokens,
            "different": n_distinct,
        }
    )


def _loads(texts: DataFrame, vocabulary: Vocabulary, sharding: Sharding) -> np.ndarray:
    """Estimate the number of trigram lookups per shard. The sample only affects load balancing."""

    def count_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, middle, first, _, _ in _count_trigrams_per_text(batches, vocabulary):
            shards, counts = np.unique(
                sharding.of_contexts(middle, first), return_counts=True
            )
            yield pa.record_batch({"shard": shards, "n": counts})

    sample = (
        texts.select("key", "text")
        .sample(_LOAD_SAMPLE_FRACTION, seed=0)
        .mapInArrow(count_requests, "shard long, n long")
    )
    loads = np.ones(len(sharding))
    for shard, n in sample.groupBy("shard").sum("n").collect():
        loads[shard] = n / _LOAD_SAMPLE_FRACTION
    return loads


def _choose_num_partitions(spark: SparkSession, ngrams: float) -> int:
    """Return the session's shuffle partition count, clamped to avoid tiny or oversized partitions."""
    return max(
        1,
        math.ceil(ngrams / _MOST_PER_TASK),
        min(get_shuffle_partitions(spark), math.ceil(ngrams / _FEWEST_PER_TASK)),
    )


def _trigrams(
    offsets: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trigrams of the padded texts in order: one per token, plus one per end boundary."""
    word = np.insert(ids, offsets[1:], BOUNDARY_ID)
    middle = np.roll(word, 1)
    return middle, np.where(middle == BOUNDARY_ID, BOUNDARY_ID, np.roll(word, 2)), word


def _count_trigrams_per_text(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (key, middle, first, word, count) for each text's distinct trigrams, sorted by key within each slice."""

    def count_slice(keys: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, ...]:
        offsets, ids = vocabulary.ids(texts)
        key_order = np.argsort(keys)
        trigrams = _trigrams(offsets, ids)
        hash_bits = 63 - _ROW_BITS
        rank = np.repeat(np.argsort(key_order), np.diff(offsets) + 1)
        order = np.argsort(rank << hash_bits | _hash_rows(trigrams, hash_bits))
        rank, *aggregated = _sum_counts_by_key(
            [rank, *trigrams], np.ones_like(rank), order
        )
        return keys[key_order][rank], *aggregated

    for batch in (
        full_batch.slice(start, _SLICE_ROWS)
        for full_batch in batches
        for start in range(0, len(full_batch), _SLICE_ROWS)
    ):
        for rows, texts in iter_text_slices(batch["text"]):
            yield count_slice(batch["key"].to_numpy()[rows], texts)


def _sum_ngrams(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum counts by n-gram and sort by n-gram. Takes and returns id columns followed by a count column."""
    *ngrams, counts = columns
    return _sum_counts_by_key(ngrams, counts, np.lexsort(ngrams[::-1]))


def _sum_counts_by_key(
    keys: Sequence[np.ndarray], counts: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct composite keys and their total counts. `order` must make equal keys adjacent."""
    is_group_start = np.zeros(len(order), bool)
    is_group_start[:1] = True
    for column in (column[order] for column in keys):
        is_group_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_group_start)
    first_rows = order[starts]
    return *(column[first_rows] for column in keys), np.add.reduceat(
        counts[order], starts
    )


def _hash_rows(columns: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Hash each row to an integer of the given bit width."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = (hashes ^ hashes >> 32 ^ column.view(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return (hashes >> 64 - bits).view(np.int64)
