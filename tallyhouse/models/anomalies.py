"""Anomaly scoring of ledger entries against per-entity baselines.

Both fitting and scoring expect converted entries with parsed memos, as stored in the warehouse. Amounts
are compared in the entity's local currency, so a missing exchange rate cannot mask an anomaly.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    rint,
    sequence,
    stack,
    struct,
    trunc,
    try_divide,
    try_element_at,
    upper,
    weekday,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import entry_day
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Table

# Log amounts are modelled with Student's t, whose heavy tails keep one typo from dominating all
# other scores. The variance prior is a few pseudo-observations that differ by a factor of e.
_TAIL_DEGREES_OF_FREEDOM = 8
_PRIOR_ENTRIES = 4

# Approximate limits on entries and recurring parties per salt bucket (`lane`). Salting spreads a hot
# (entity, subject) key across many tasks and keeps the party map that each entry searches small.
_ENTRIES_PER_SALT = 50_000
_PARTIES_PER_SALT = 128

_SUBJECT_KEY = ("owner", "subject")


class BookingBaselines:
    """Per-entity booking baselines, persisted as three tables so that later entries can be scored too.

    Each ``typical_...`` column is the average number of entries that share an entry's value. Rarity
    is measured relative to it, so a new card is not anomalous where every card is new.

    A fourth table holds salt bucket counts for the few skewed subjects. It has no effect on scores.
    """

    def __init__(self, model_dir: Location):
        key_fields = {"owner": "string", "subject": "string"}
        self._entities = Table(
            model_dir / "entities",
            {
                "owner": "string",
                "timings": "map<string,bigint>",
                **_double_fields("typical_timing", "typical_subject"),
            },
        )
        self._subjects = Table(
            model_dir / "subjects",
            {
                **key_fields,
                "subject_entries": "bigint",
                **_double_fields("size_mean", "size_variance", "typical_party"),
            },
        )
        self._parties = Table(
            model_dir / "parties",
            {**key_fields, "party": "string", "party_entries": "bigint"},
        )
        self._lanes = Table(model_dir / "lanes", {**key_fields, "lanes": "bigint"})

    def learn(self, ledger: DataFrame) -> None:
        """Fit the baselines in a single scan of the ledger and overwrite the stored tables."""
        spark = ledger.sparkSession
        with ScratchDir(spark) as scratch:
            counts = scratch.save(_aggregate_features(ledger))
            timings = (
                counts.dropna(subset="timing")
                .groupBy("owner", "timing")
                .agg(F.sum("entries").alias("entries"))
            )
            recurring_parties = counts.dropna(subset="party").withColumnRenamed(
                "entries", "party_entries"
            )
            subjects = scratch.save(_subject_baselines(counts))
            outputs = {
                self._entities: _entity_baselines(subjects, timings),
                self._subjects: subjects,
                self._parties: recurring_parties,
                self._lanes: subjects.filter(col("lanes") > 1),
            }
            run_concurrently(
                spark, (partial(table.overwrite, df) for table, df in outputs.items())
            )

    def score(self, ledger: DataFrame) -> DataFrame:
        """Return each entry with four component scores, their sum as `score` and the top one as `main_reason`.

        Each component is the log of how much less likely the entry is than a typical entry of its
        entity: 0 is normal, and 4.6 is a hundred times rarer. An unknown entity scores 0.

        * amount: its magnitude relative to the entity's entries with the same subject and direction;
        * subject: how rarely the entity books that subject in that direction;
        * timing: how rarely it books with that timing, e.g. at night, undated or out of period;
        * counterparty: how rarely that card or payee appears under that subject.
        """
        features = _feature_columns()
        owner_key = {"owner": features["owner"]}
        subject_key = {name: features[name] for name in _SUBJECT_KEY}
        output_cols = (
            "entity",
            "period",
            "entry_ts",
            "subject_l1",
            "subject_l2",
            "subject_l3",
            "account_alias",
        )
        amount_cols = ("amount", "amount_converted")

        # To keep shuffles small, prune to the output columns and reduce each baseline to a score before the next one.
        entries = lookup(
            ledger.select(*output_cols, features["party"].alias("party"), *amount_cols),
            self._lanes.read(),
            subject_key,
        )
        salt = when(
            col("party").isNull(), _salt_column("period", "entry_ts", "amount")
        ).otherwise(_salt_column("party"))
        # A shuffle hash join avoids sorting the entries, which far outnumber the profiles.
        entries = lookup(
            entries,
            self._profiles().hint("shuffle_hash"),
            {**subject_key, "lane": salt},
            spread_by=(),
        )
        squared_z_score = F.pow(features["size"] - col("size_mean"), 2) / col(
            "size_variance"
        )
        party_rarity = _rarity_score(
            "typical_party", try_element_at("parties", "party")
        )
        entries = _with_scores(
            entries,
            amount=(_TAIL_DEGREES_OF_FREEDOM + 1)
            / 2
            * log1p(squared_z_score / _TAIL_DEGREES_OF_FREEDOM),
            counterparty=when(col("party").isNotNull(), party_rarity),
        )
        entries = _with_scores(
            lookup(entries, self._entities.read(), owner_key),
            subject=_rarity_score("typical_subject", col("subject_entries")),
            timing=_rarity_score(
                "typical_timing", try_element_at("timings", features["timing"])
            ),
        )

        scores = {
            name: col(f"{name}_score")
            for name in ("amount", "subject", "timing", "counterparty")
        }
        score_structs = (
            struct(score.alias("score"), lit(name).alias("aspect"))
            for name, score in scores.items()
        )
        top_component = greatest(*score_structs)
        return entries.select(
            *output_cols,
            col("party").alias("counterparty"),
            *amount_cols,
            *scores.values(),
            _round_score(sum(scores.values())).alias("score"),
            when(top_component["score"] > 0, top_component["aspect"]).alias(
                "main_reason"
            ),
        )

    def _profiles(self) -> DataFrame:
        """Return one row per subject and salt (`lane`), with the subject's baselines and that salt's `parties` counts."""
        salt_counts = self._lanes.read()
        parties = lookup(
            self._parties.read(), salt_counts, _SUBJECT_KEY, spread_by=["party"]
        )
        parties = parties.groupBy(
            *_SUBJECT_KEY, _salt_column("party").alias("lane")
        ).agg(
            map_from_entries(collect_list(struct("party", "party_entries"))).alias(
                "parties"
            )
        )
        all_salts = explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
        subjects = lookup(
            self._subjects.read(), salt_counts, _SUBJECT_KEY, spread_by=()
        ).withColumn("lane", all_salts)
        return subjects.drop("lanes").join(parties, [*_SUBJECT_KEY, "lane"], "left")


def _feature_columns() -> dict[str, Column]:
    """Build the feature expressions: `owner`, `subject`, `timing`, `party` and `size` (log absolute amount)."""
    entry_ts = col("entry_ts")
    month = trunc(entry_day(), "month")
    direction = (
        when(col("amount") < 0, "out").when(col("amount") > 0, "in").otherwise("zero")
    )
    time_of_day = (
        when(entry_ts == entry_day().cast("timestamp_ntz"), "no time")
        .when(hour(entry_ts) < 6, "night")
        .when(hour(entry_ts) < 18, "day")
        .otherwise("evening")
    )
    timing = (
        when(entry_ts.isNull(), "undated")
        .when(month < col("period"), "booked late")
        .when(month > col("period"), "booked early")
        .otherwise(
            concat_ws(" ", when(weekday(entry_day()) >= 5, "weekend"), time_of_day)
        )
    )
    return {
        "owner": upper("entity"),
        "subject": concat_ws("/", "subject_l1", "subject_l2", "subject_l3", direction),
        "timing": timing,
        "party": coalesce(
            *(
                when(col(name) != "", col(name))
                for name in ("other_card", "counterparty")
            )
        ),
        "size": log1p(F.abs("amount").cast("double")),
    }


def _aggregate_features(ledger: DataFrame) -> DataFrame:
    """Count each subject's `entries` by `timing` (with `size` sums) and, in separate rows, by recurring `party`."""
    party = col("party")
    is_timing_row = col("timing").isNotNull()
    null = lit(None)
    timing_row = ("timing", null, "size", party.isNotNull())
    party_row = (null, party, null, null)
    stacked = stack(lit(2), *timing_row, *party_row).alias(
        "timing", "party", "size", "has_party"
    )
    features = (
        ledger.withColumns(_feature_columns())
        .select(*_SUBJECT_KEY, stacked)
        .filter(is_timing_row | party.isNotNull())
    )
    counts = features.groupBy(*_SUBJECT_KEY, "timing", "party").agg(
        count("*").alias("entries"),
        count_if("has_party").alias("with_party"),
        count("size").alias("sized"),
        F.sum("size").alias("size_sum"),
        F.sum(F.pow("size", 2)).alias("size_squares"),
    )
    # Most cards appear only once. Dropping them is safe because a missing party is scored with a count of 1.
    return counts.filter(is_timing_row | (col("entries") > 1))


def _subject_baselines(counts: DataFrame) -> DataFrame:
    size_count = F.sum("sized")
    size_sum = F.sum("size_sum")
    mean = try_divide(size_sum, size_count)
    entries = col("entries")
    is_party_row = col("party").isNotNull()
    subject_entries = F.sum(when(~is_party_row, entries))
    # Count same-party pairs: each entry pairs with itself and, if its party recurs, with that party's other entries.
    party_entries = F.sum("with_party")
    other_pairs = F.sum(when(is_party_row, F.pow(entries, 2) - entries).otherwise(0))
    return counts.groupBy(*_SUBJECT_KEY).agg(
        subject_entries.alias("subject_entries"),
        mean.alias("size_mean"),
        (
            (F.sum("size_squares") - size_sum * mean + _PRIOR_ENTRIES)
            / (size_count + _PRIOR_ENTRIES)
        ).alias("size_variance"),
        try_divide(party_entries + other_pairs, party_entries).alias("typical_party"),
        ceil(
            greatest(
                subject_entries / _ENTRIES_PER_SALT, count("party") / _PARTIES_PER_SALT
            )
        ).alias("lanes"),
    )


def _entity_baselines(subjects: DataFrame, timings: DataFrame) -> DataFrame:
    subject_stats = subjects.groupBy("owner").agg(
        _weighted_mean_count(col("subject_entries")).alias("typical_subject")
    )
    # There are only eleven timing categories, so an entity's counts fit in one row.
    timing_stats = timings.groupBy("owner").agg(
        map_from_entries(collect_list(struct("timing", "entries"))).alias("timings"),
        _weighted_mean_count(col("entries")).alias("typical_timing"),
    )
    return subject_stats.join(timing_stats, "owner")


def _salt_column(*hash_cols: str) -> Column:
    return pmod(xxhash64(*hash_cols), coalesce("lanes", lit(1)))


def _with_scores(entries: DataFrame, **scores: Column) -> DataFrame:
    return entries.withColumns(
        {f"{name}_score": _round_score(value) for name, value in scores.items()}
    )


def _weighted_mean_count(entry_count: Column) -> Column:
    """Aggregate per-value counts into a mean, weighting each value by its number of entries."""
    return F.sum(F.pow(entry_count, 2)) / F.sum(entry_count)


def _rarity_score(baseline_col: str, entry_count: Column) -> Column:
    return greatest(log(col(baseline_col) / coalesce(entry_count, lit(1))), lit(0.0))


def _round_score(score: Column) -> Column:
    """Round to four decimal places, treating null as 0. Avoids the per-row decimal conversion of `F.round`."""
    return rint(null_to_zero(score) * 1e4) / 1e4


def _double_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")
