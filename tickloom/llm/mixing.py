"""Mix sources to target weights using whole-source repeats and Pareto order sampling.

The sampling method follows Rosén, "On Sampling with Probability Proportional to Size" (1997). Sampling a fixed
number of documents would give a high-variance word count, so each source is stratified by document size. The sampling
plan is computed from ids and sizes alone and has one row per stratum, so applying it does not shuffle text unless the
number of sources is very large.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import text_digest, broadcast_or_skew_join, with_lookup
from tickloom.operators.ordered import with_rank
from tickloom.scratch import materialize

# Takes one row per source, with `source` and `source_size`, and adds a non-negative `weight` column.
WeightFn = Callable[[DataFrame], DataFrame]

# Bin resolution for log ranks. At this resolution, a bin holds at most 1/1024 of a stratum.
_BINS_PER_UNIT = 256
_STRATA_PER_DOUBLING = 8
# When computing sample sizes, log inclusion odds are quantized to this many steps per unit.
_ODDS_STEPS = 16
_MIN_ODDS = 1e-12


def _source_sort_key(source: Column) -> Column:
    """Return a non-null string key that preserves source order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFn:
    """Return a weight function that looks up each source in `weights`, falling back to `default_weight`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(*weights: float) -> WeightFn:
    """Return a weight function that cycles through `weights`, with sources in code point order and nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"all": F.lit(0), "spelled": _source_sort_key(F.col("source"))}
        )
        ranked = with_rank(keyed, ["all"], ["spelled"])
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("rank") - 1) % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` size in proportion to its weight, redistributing any excess from capped sources."""
    cap = F.col("source_size").cast("double") * max_repeats
    weight = F.col("weight")
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight > cap
        sums = map(
            F.sum, ["source_size", F.when(is_capped, cap), F.when(~is_capped, weight)]
        )
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = max(
            size_per_weight, (share * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _inclusion_probabilities(
    log_odds: np.ndarray, word_counts: np.ndarray, budget: float
) -> np.ndarray:
    """Return inclusion probabilities, scaling the odds by bisection so the expected sample has `budget` words."""
    low, high = -80.0, 80.0
    for _ in range(40):
        mid = (low + high) / 2
        probabilities = 1 / (1 + np.exp(-mid - log_odds))
        low, high = (mid, high) if probabilities @ word_counts < budget else (low, mid)
    return probabilities


def _compute_sample_sizes(cells: pa.Table) -> pa.Table:
    """Compute the sample size for each stratum of one source, given its counts by stratum and odds.

    The sample size is the rounded sum of the stratum's inclusion probabilities. Strata are processed from longest
    documents to shortest, and the remaining probabilities are rescaled to compensate for each rounding error.
    """
    cells = cells.sort_by([("stratum", "descending"), ("step", "ascending")])
    strata, steps, doc_counts, word_counts = (
        cells[name].to_numpy() for name in ("stratum", "step", "documents", "words")
    )
    starts = np.flatnonzero(np.diff(strata, prepend=np.inf))
    budget = cells["budget"][0].as_py()
    sample_sizes = []
    for start, stop in zip(starts, [*starts[1:], len(cells)]):
        probabilities = _inclusion_probabilities(
            steps[start:] / _ODDS_STEPS, word_counts[start:], budget
        )[: stop - start]
        expected_docs = probabilities @ doc_counts[start:stop]
        remaining_words = word_counts[stop:].sum()
        mean_size = probabilities @ word_counts[start:stop] / expected_docs
        # Round to nearest, unless the remaining strata could not compensate for the rounding error.
        candidates = np.array([np.floor(expected_docs), np.ceil(expected_docs)])
        residuals = budget - candidates * mean_size
        best = np.lexsort(
            (
                np.abs(candidates - expected_docs),
                np.abs(residuals - np.clip(residuals, 0, remaining_words)),
            )
        )[0]
        budget = residuals[best]
        sample_sizes.append(int(candidates[best]))
    return pa.table({"key": cells["key"].take(starts), "count": sample_sizes})


def _find_cutoff_step(
    df: DataFrame, step_column: str, sample_sizes: DataFrame
) -> DataFrame:
    """Find each stratum's first step whose running total exceeds `count`, and the count still to sample from it."""
    steps = df.groupBy("key", step_column).agg(F.count("*").alias("documents"))
    running_total = F.sum("documents").over(
        Window.partitionBy("key").orderBy(step_column)
    )
    steps = steps.withColumn("before", running_total - F.col("documents")).join(
        sample_sizes.select("key", "count"), "key"
    )
    remaining = F.col("count") - F.col("before")
    return steps.filter((remaining >= 0) & (remaining < F.col("documents"))).select(
        "key", step_column, remaining.alias("count")
    )


def _find_rank_cutoffs(ranked: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Find the exclusive rank cutoff that selects `count` documents from each stratum.

    The bin containing the cutoff is located first, so only that bin's documents need to be sorted.
    """
    binned = ranked.withColumn("bin", F.floor(F.col("rank") * _BINS_PER_UNIT))
    cutoff_bins = materialize(_find_cutoff_step(binned, "bin", sample_sizes))
    cutoff_bin_docs = broadcast_or_skew_join(
        binned, cutoff_bins.select("key", "bin"), ["key", "bin"], "inner"
    )
    cutoffs = sample_sizes.select("key").join(
        _find_cutoff_step(cutoff_bin_docs, "rank", cutoff_bins), "key", "left"
    )
    return cutoffs.select(
        "key", F.coalesce("rank", F.lit(float("inf"))).alias("border")
    )


def allocate_copies(
    docs: DataFrame,
    size: Column,
    weights: WeightFn,
    inclusion_odds: Column | None = None,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A `share` of the total size is split across sources by weight, with each source capped at `max_repeats` times its
    own size. Every document gets floor(target / source_size) guaranteed copies. The remainder is sampled, with
    `inclusion_odds` scaled per source so that the expected sample size matches it. The scaled odds determine how many
    documents each stratum contributes, and those with the lowest ratio of random odds to inclusion odds are selected.
    Sizes within a stratum differ by less than 10%, which keeps each source close to its target.

    Randomness depends only on id, size and `seed`, so reruns are deterministic. Duplicate rows tie: they are sampled
    together, or not at all if that would exceed the sample size. A null source is treated as a separate source, a null
    or negative size counts as 0, and rows with null or zero odds are sampled last. Existing columns with the four
    output names are overwritten, all others are preserved, and empty input returns no rows.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    source = F.col(source_column).cast("string")
    odds = F.nanvl(
        (F.lit(1) if inclusion_odds is None else inclusion_odds).cast("double"),
        F.lit(0.0),
    )
    odds = F.least(F.greatest(odds, F.lit(_MIN_ODDS)), F.lit(1 / _MIN_ODDS))
    inputs = {"id": F.col(id_column), "source": source, "size": size, "odds": odds}

    def log_rank(row: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), row["id"], row["size"]), 12)
            + 0.5
        ) / 2.0**52
        return F.log(uniform / (1 - uniform) / row["odds"])

    def stratum(row: Column) -> Column:
        return F.floor(F.log2(row["size"] + 0.5) * _STRATA_PER_DOUBLING)

    def join_key(row: Column) -> Column:
        return text_digest(F.concat(stratum(row), _source_sort_key(row["source"])))

    row = F.struct(*inputs)
    metadata = materialize(
        docs.select(*[value.alias(name) for name, value in inputs.items()])
    )
    odds_step = F.round(F.log("odds") * _ODDS_STEPS)
    ranked = metadata.withColumns(
        {
            "key": join_key(row),
            "stratum": stratum(row),
            "step": odds_step,
            "rank": log_rank(row),
        }
    )
    cells = ranked.groupBy("source", "key", "stratum", "step").agg(
        F.count("*").alias("documents"), F.sum("size").alias("words")
    )
    cells = materialize(cells.withColumn("name", _source_sort_key(F.col("source"))))
    sources = materialize(
        weights(
            cells.groupBy("name", "source").agg(F.sum("words").alias("source_size"))
        )
    )
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    )
    budget = F.greatest(
        F.col("target") - guaranteed_copies * F.col("source_size"), F.lit(0.0)
    )
    targets = _with_targets(sources, share, max_repeats).withColumns(
        {"certain": guaranteed_copies, "budget": budget}
    )
    cells = cells.join(targets.drop("source"), "name")
    cells_by_source = cells.filter(
        (F.col("budget") > 0) & (F.col("words") > 0)
    ).groupBy("name")
    cutoffs = _find_rank_cutoffs(
        ranked,
        materialize(
            cells_by_source.applyInArrow(
                _compute_sample_sizes, "key binary, count bigint"
            )
        ),
    )
    plan = materialize(
        cells.select("key", "source_size", "target", "certain")
        .distinct()
        .join(cutoffs, "key", "left")
    )

    def build_output_columns(row: Column) -> dict[str, Column]:
        copies = row["certain"] + F.when(log_rank(row) < row["border"], 1).otherwise(0)
        return {
            "size": row["size"],
            "source_size": row["source_size"],
            "target": row["target"],
            "copies": copies,
        }

    return with_lookup(
        docs,
        join_key(F.struct(size.alias("size"), source.alias("source"))),
        plan,
        build_output_columns,
        **inputs,
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: WeightFn,
    inclusion_odds: Column | None = None,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    **options,
) -> DataFrame:
    """Return each row of `docs`, unchanged, once per copy assigned by `allocate_copies` with the given `options`."""
    odds = F.lit(1) if inclusion_odds is None else inclusion_odds
    wrapped = docs.select(id_column, source_column, size, odds, F.struct("*"))
    wrapped = wrapped.toDF("doc_id", "source", "size", "odds", "row")
    allocated = allocate_copies(
        wrapped, F.col("size"), weights, F.col("odds"), **options
    )
    return allocated.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )
