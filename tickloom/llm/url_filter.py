"""Rule-based URL filtering, falling back to the likelihood ratio of two character-level language models.

URLs labeled by the rules are the training data: one variable-order Markov model is trained on allowed URLs and
another on blocked URLs. Everything runs as native Spark expressions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    text_digest,
    in_fold,
    broadcast_or_skew_join,
    with_lookup,
)
from tickloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The start and end markers are bytes that never occur in UTF-8.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
# Scores are calibrated in bins of 0.01 between -20 and 20, so at most 4,001 bins are collected.
_BINS_PER_UNIT, _SCORE_RANGE = 100, 20.0


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Ties go to the first rule listed."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_url(url: Column, order: int) -> Column:
    """Convert a URL to model input bytes: strip the scheme, lowercase, map digits to 0 and add boundary markers."""
    without_scheme = F.regexp_replace(
        F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""
    )
    normalized = F.translate(
        without_scheme,
        f"{_ASCII_UPPERCASE}123456789",
        f"{_ASCII_UPPERCASE.lower()}000000000",
    )
    return F.concat(F.lit(_START * order), normalized.cast("binary"), F.lit(_END))


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each URL into one row per symbol, with `gram` holding the `order` preceding symbols and that symbol."""
    positions = urls.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.length("spelling") - order)).alias("position"),
    )
    return positions.withColumn(
        "gram", F.substring("spelling", F.col("position"), order + 1)
    )


def _compute_log_likelihood_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's log P(symbol | context) under the allow model minus that under the block model.

    Witten-Bell smoothing interpolates every context with the next shorter one, down to a uniform distribution.
    Unseen contexts back off entirely, so the effective order varies with the training data. No step has a hot
    key: a context has at most 256 continuations, and an n-gram at most 256 extensions.
    """
    suffixes = counts.select(
        F.explode(F.sequence(F.lit(1), F.lit(order + 1))).alias("size"), "*"
    )
    ngram = F.substring("gram", -F.col("size"), F.col("size")).alias("gram")
    totals = suffixes.groupBy("size", ngram).agg(
        *[F.sum(label).alias(label) for label in (ALLOW, BLOCK)]
    )
    context_window = Window.partitionBy(F.substring("gram", 1, F.col("size") - 1))
    for label in (ALLOW, BLOCK):
        num_tokens = F.sum(label).over(context_window)
        num_types = F.count_if(F.col(label) > 0).over(context_window)
        totals = totals.withColumn(
            f"{label}_own",
            F.coalesce(F.try_divide(label, num_tokens + num_types), F.lit(0.0)),
        )
        totals = totals.withColumn(
            f"{label}_escape",
            F.coalesce(F.try_divide(num_types, num_tokens + num_types), F.lit(1.0)),
        )
    smoothing_terms = materialize(totals.drop(ALLOW, BLOCK))

    probabilities = None
    for size in range(1, order + 2):
        ngrams = smoothing_terms.filter(F.col("size") == size)
        if probabilities is None:
            ngrams = ngrams.withColumns(
                {label: F.lit(1 / _ALPHABET_SIZE) for label in (ALLOW, BLOCK)}
            )
        else:
            lower_order = probabilities.withColumnRenamed("gram", "suffix")
            ngrams = ngrams.withColumn("suffix", F.substring("gram", 2, size - 1)).join(
                lower_order, "suffix"
            )
        interpolated = [
            (F.col(f"{label}_own") + F.col(f"{label}_escape") * F.col(label)).alias(
                label
            )
            for label in (ALLOW, BLOCK)
        ]
        probabilities = ngrams.select("gram", *interpolated)
    return probabilities.select(
        "gram", (F.log(ALLOW) - F.log(BLOCK)).alias("log_ratio")
    )


def _calibrate_threshold(held_out: DataFrame, block_cost: float) -> float:
    """Find the score threshold that best separates the held-out URLs. On a tie, use the widest gap's midpoint."""
    score = F.least(F.greatest("score", F.lit(-_SCORE_RANGE)), F.lit(_SCORE_RANGE))
    count_exprs = [F.count_if(F.col("label") == label) for label in (ALLOW, BLOCK)]
    bins = sorted(
        held_out.groupBy(F.floor(score * _BINS_PER_UNIT)).agg(*count_exprs).collect()
    )
    allowed, blocked = (
        list(itertools.accumulate(row[column] for row in bins)) for column in (1, 2)
    )
    if len(bins) < 2 or not (allowed[-1] and blocked[-1]):
        return 0.0
    candidates = [
        (
            block_cost * allowed[i] / allowed[-1] - blocked[i] / blocked[-1],
            lower[0] - upper[0],
            lower[0] + 1 + upper[0],
        )
        for i, (lower, upper) in enumerate(itertools.pairwise(bins))
    ]
    return min(candidates)[2] / 2 / _BINS_PER_UNIT


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    *,
    order: int = 4,
    block_cost: float = 1.0,
) -> DataFrame:
    """Add the host, path, matching rule, model score and verdict (allow or block) to each row.

    The score is the mean log-likelihood ratio per symbol, with contexts of up to `order` bytes; higher means more
    similar to the allowed URLs. A fifth of the rule-labeled URLs is held out to calibrate the threshold below
    which an unmatched URL is blocked. The threshold minimizes the false-allow rate plus `block_cost` times the
    false-block rate.

    URLs are deduplicated for training and never truncated. Null is treated as an empty URL. Without training
    examples of both classes, the score is null and unmatched URLs are allowed. The five output columns overwrite
    existing columns of the same name, and all others are preserved. Empty input returns no rows.
    """
    url = F.coalesce(url_column, F.lit(""))
    distinct_urls = pages.select(url.alias("url")).distinct()
    distinct_url_col = F.col("url")
    urls = materialize(
        distinct_urls.select(
            text_digest(distinct_url_col).alias("key"),
            _match_longest_rule(
                extract_host(distinct_url_col), extract_path(distinct_url_col), rules
            )["verdict"].alias("label"),
            in_fold(distinct_url_col, 5, 0).alias("held_out"),
            _normalize_url(distinct_url_col, order).alias("spelling"),
        )
    )
    training_filters = [
        ((F.col("label") == label) & ~F.col("held_out")) for label in (ALLOW, BLOCK)
    ]
    count_exprs = [
        F.count_if(condition).alias(label)
        for label, condition in zip((ALLOW, BLOCK), training_filters)
    ]
    log_ratios = materialize(
        _compute_log_likelihood_ratios(
            _explode_ngrams(urls, order).groupBy("gram").agg(*count_exprs), order
        )
    )
    mean_log_ratio = (
        F.avg("log_ratio")
        if all(urls.agg(*count_exprs).first())
        else F.max(F.lit(None).cast("double"))
    )
    scored_ngrams = broadcast_or_skew_join(
        _explode_ngrams(urls, order), log_ratios, ["gram"], "inner"
    )
    scores = materialize(
        scored_ngrams.groupBy("key", "label", "held_out").agg(
            mean_log_ratio.alias("score")
        )
    )
    threshold = _calibrate_threshold(scores.filter("held_out").dropna(), block_cost)

    def build_output_columns(row: Column) -> dict[str, Column]:
        matched_rule = _match_longest_rule(row["host"], row["path"], rules)
        verdict = F.coalesce(
            matched_rule["verdict"],
            F.when(row["score"] < threshold, BLOCK),
            F.lit(ALLOW),
        )
        columns = {
            "host": row["host"],
            "path": row["path"],
            "rule": matched_rule["rule"],
        }
        return columns | {"verdict": verdict, "score": row["score"]}

    score_lookup = scores.select("key", "score")
    return with_lookup(
        pages,
        text_digest(url),
        score_lookup,
        build_output_columns,
        host=extract_host(url),
        path=extract_path(url),
    )
