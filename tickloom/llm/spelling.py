"""Group the words of a corpus with their likely misspellings.

Two words are near if their edit distance is 1: one inserted, deleted or substituted code point. The edit falls in
one half of the longer word, so both words share the other half. Each word is therefore sharded by a blocking key
for each half, and every shard searches an FM-index of only its own words. The cost is linear rather than quadratic
in the vocabulary size. Shards return a match count and the best match per word, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.fm_index import WordIndex
from tickloom.llm.frames import broadcast_or_skew_join, materialize_in_small_batches
from tickloom.operators.graphs import resolve_pointers
from tickloom.scratch import materialize

# Regex character class for ASCII letters and the upper range of Latin-1.
LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NEAR_WORDS_SCHEMA = "word string, n bigint, n_near bigint, best string, best_n bigint"


def extract_words(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = (),
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Return one row per maximal run of `letters`, with the `keep` columns and the ASCII-lowercased `word`.

    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are dropped.
    """
    matches = F.regexp_extract_all(text, F.lit(f"{letters}{{{min_length},}}+"), 0)
    word = F.col("word")
    # `lower` is faster than `translate` but also changes non-ASCII capitals, so use it only for ASCII words.
    lowered = F.when(F.octet_length(word) == F.length(word), F.lower(word))
    words = docs.select(*keep, F.explode(matches).alias("word"))
    return words.withColumn(
        "word",
        lowered.otherwise(
            F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
        ),
    )


def _bisect_ranges(ranges: DataFrame) -> DataFrame:
    """Bisect each candidate edit range [start, stop) and hash the text outside each half into a blocking `key`.

    Positions refer to the longer word of a pair, which has `length` letters. The shorter word gets the same key.
    """
    start, stop = F.col("start"), F.col("stop")
    middle = F.shiftright(start + stop, 1)
    subranges = [
        F.struct(low.alias("start"), high.alias("stop"))
        for low, high in ((start, middle), (middle, stop))
    ]
    halves = ranges.select("word", "n", "length", F.inline(F.array(*subranges))).filter(
        start < stop
    )
    affixes = F.left("word", start), F.right("word", F.col("length") - stop)
    return halves.withColumn("key", F.xxhash64("length", start, stop, *affixes))


def _assign_blocking_keys(words: DataFrame, crowd: int) -> DataFrame:
    """Return one row per word and blocking key. Near words share the key of the range that contains their edit.

    Hot keys (more than `crowd` words) are bisected again, down to one letter, where the alphabet bounds their size.
    """
    lengths = words.withColumn(
        "length", F.explode(F.array(F.length("word"), F.length("word") + 1))
    )
    ranges = _bisect_ranges(
        lengths.withColumns({"start": F.lit(0), "stop": F.col("length")})
    )
    finalized = []
    can_bisect = F.col("stop") - F.col("start") > 1
    while True:
        hot_keys = materialize(
            ranges.filter(can_bisect)
            .groupBy("key")
            .count()
            .filter(F.col("count") > crowd)
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, finalized, ranges)
        with_counts = materialize(broadcast_or_skew_join(ranges, hot_keys, ["key"]))
        is_hot = F.col("count").isNotNull() & can_bisect
        finalized.append(with_counts.filter(~is_hot).drop("count"))
        ranges = _bisect_ranges(with_counts.filter(is_hot))


def _search_shard(shard: pa.Table) -> pa.Table:
    # Sort so that a word's best match is the one with the lowest index.
    words = shard.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    index = WordIndex(words["word"].to_pylist())
    queries = shard.filter(pc.equal(pc.utf8_length(shard["word"]), shard["length"]))
    word_ids = pc.index_in(queries["word"], words["word"].combine_chunks()).to_numpy()
    n_near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    for src, dst in index.search(
        word_ids, queries["start"].to_numpy(), queries["stop"].to_numpy()
    ):
        # Equal-length matches are found in both directions, but a shorter match needs its reverse pair added.
        is_shorter = index.lengths[dst] < index.lengths[src]
        src, dst = np.concatenate([src, dst[is_shorter]]), np.concatenate(
            [dst, src[is_shorter]]
        )
        np.add.at(n_near, src, 1)
        np.minimum.at(best, src, dst)
    matched = np.flatnonzero(n_near)
    columns = [
        *words.take(matched).columns,
        n_near[matched],
        *words.take(best[matched]).columns,
    ]
    return pa.table(columns, names=["word", "n", "n_near", "best", "best_n"])


def find_near_words(
    words: DataFrame, *, shard_letters: int = 500_000, crowd: int = 2_000
) -> DataFrame:
    """Add the near-word count `n_near`, the `best` match and its count `best_n` to distinct, non-empty (word, n) rows.

    The best match has the highest n, with ties broken by code point order. Both columns are null if nothing matches.
    `words` is scanned more than once. `shard_letters` and `crowd` control task size and never affect the result.
    """
    (total_letters,) = words.agg(F.sum(F.length("word") + 1)).first()
    # Each word is replicated four times: once per half, as both the longer and the shorter word of a pair.
    n_shards = max(
        math.ceil(4 * (total_letters or 0) / shard_letters),
        words.sparkSession.sparkContext.defaultParallelism,
    )
    sharded = _assign_blocking_keys(words, crowd).withColumn(
        "key", F.pmod("key", F.lit(n_shards))
    )
    matches = sharded.groupBy("key").applyInArrow(_search_shard, _NEAR_WORDS_SCHEMA)
    sort_key = F.when(
        F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best", "best_n")
    )
    totals = (
        matches.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.min(sort_key).alias("preferred"),
        )
    )
    return totals.select("word", "n", "n_near", "preferred.best", "preferred.best_n")


def group_spellings(
    occurrences: DataFrame,
    word: str = "word",
    count: Column | None = None,
    *,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    **shard_options: int,
) -> DataFrame:
    """Group spelling variants, one row per distinct word with at least `min_length` code points and `min_count` uses.

    Each input row counts as one occurrence, or as `count` if given, so duplicate rows are summed. Null and empty
    words are dropped, other columns are ignored, and empty input returns no rows. `shard_options` are passed to
    `find_near_words`.

    A word's `form` is its most frequent near word (ties broken by code point order) if that word is at least
    `ratio` times as frequent, and null otherwise. Following forms transitively gives the `root`, which identifies
    the group. A word with no form is its own root. The count columns are `n`, `n_near` and `form_n`.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must be above 1, or two words could be each other's form"
        )
    cleaned = occurrences.select(
        F.make_valid_utf8(word).alias("word"),
        F.lit(1 if count is None else count).alias("n"),
    )
    counts = (
        cleaned.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    matches = find_near_words(
        materialize_in_small_batches(counts.filter(F.col("n") >= max(min_count, 1))),
        **shard_options,
    )

    is_variant = F.col("best_n") >= ratio * F.col("n")
    form, form_n = (F.when(is_variant, F.col(name)) for name in ("best", "best_n"))
    forms = materialize(
        matches.select(
            "word", form.alias("form"), "n", "n_near", form_n.alias("form_n")
        )
    )
    # Counts grow by at least a factor of `ratio` per hop, so pointer chains are short.
    roots = resolve_pointers(
        forms.dropna(subset=["form"]).select("word", "form").toDF("node", "target")
    )
    with_roots = forms.join(
        roots.select(F.col("node").alias("word"), "end"), "word", "left"
    )
    return with_roots.select(
        "word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n"
    )
