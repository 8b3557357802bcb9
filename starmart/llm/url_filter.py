"""Rule-based URL classification, with a Markov model fallback for URLs that match no rule.

Allowed and blocked URLs each train a character Markov model, in which every order up to a
maximum is interpolated with the next lower one (Witten-Bell smoothing). A URL's ``gap`` is its
per-character log-likelihood ratio under the two models. Held-out, rule-labeled URLs are used to
calibrate the gap into a probability. The models are DataFrames, so they may be of any size.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    isnotnull,
    left,
    length,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.calibration import fit_logistic
from starmart.llm.frames import skew_aware_left_join, column, text_column
from starmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_CLASSES = (ALLOW, BLOCK)

# Control characters used as start-of-URL and end-of-URL padding.
_START, _END = "\x02", "\x03"

# Gaps are rounded for calibration, which leaves only a few thousand distinct values to collect.
_GAP_DECIMAL_PLACES = 2


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    key: str = "page_id",
    url: str = "url",
    order: int = 5,
    calibration_folds: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each URL and return ``key, host, path, rule, verdict, gap, block_probability``.

    The longest matching rule applies, and ``block`` wins ties. If no rule matches, a URL is blocked
    when its probability exceeds ``threshold``. Rule-labeled URLs are deduplicated, then one in
    ``calibration_folds`` is held out for calibration and the rest train the models. Unless the
    calibration set contains both classes, the probability is 0 and only rules can block a URL.

    A null URL is treated as empty. Without ``://``, host and path are empty. URLs are never
    truncated, each input row produces one output row, and other columns are ignored.
    """
    url_col = text_column(url)
    page_urls = pages.select(column(key), url_col, unhex(md5(url_col))).toDF(
        "key", "url", "id"
    )
    distinct_urls = page_urls.groupBy("id", "url").agg(count("*").alias("copies"))
    urls = materialize(
        apply_rules(distinct_urls, rules).select("id", "url", "copies", "verdict")
    )

    is_holdout = pmod(xxhash64("id"), lit(calibration_folds)) == 0
    ngram_counts = count_ngrams(urls.filter(~is_holdout), order)
    scores = materialize(
        likelihood_gaps(urls, ngram_counts, order).join(urls.drop("url"), "id")
    )
    probability = calibrate(scores.filter(is_holdout))

    scored_pages = apply_rules(
        skew_aware_left_join(page_urls, scores.drop("verdict"), "id", "copies"), rules
    )
    predicted_verdict = when(probability > threshold, BLOCK).otherwise(ALLOW)
    return scored_pages.select(
        col("key").alias(key),
        "host",
        "path",
        "rule",
        coalesce("verdict", predicted_verdict).alias("verdict"),
        "gap",
        probability.alias("block_probability"),
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the matching ``rule`` and ``verdict``."""
    url_pattern = "://([^/?#]*)([^?#]*)"
    letters = "abcdefghijklmnopqrstuvwxyz"
    host = translate(regexp_extract("url", url_pattern, 1), letters.upper(), letters)
    parsed_urls = urls.withColumns(
        {"host": host, "path": regexp_extract("url", url_pattern, 2)}
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    conditions = [(rule.fits(col("host"), col("path")), rule) for rule in sorted_rules]
    null_string = lit(None).cast("string")
    return parsed_urls.withColumns(
        {
            "rule": coalesce(
                *[when(matches, rule.name) for matches, rule in conditions], null_string
            ),
            "verdict": coalesce(
                *[when(matches, rule.verdict) for matches, rule in conditions],
                null_string,
            ),
        }
    )


def count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Train both models by counting each ``gram`` (a context and its next character) per class."""
    ngrams = urls.filter(isnotnull("verdict")).select("verdict", _explode_ngrams(order))
    max_order_counts = ngrams.groupBy("gram").agg(
        *[count_if(col("verdict") == label).alias(label) for label in _CLASSES]
    )
    suffix_counts = max_order_counts.select(
        _explode_suffixes(order).alias("gram"), *_CLASSES
    )
    return suffix_counts.groupBy("gram").agg(
        *[F.sum(label).alias(label) for label in _CLASSES]
    )


def likelihood_gaps(urls: DataFrame, ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute each ``url``'s ``gap`` in nats, by unique ``id``. Positive values favor ``block``."""
    occurrences = urls.select("id", _explode_ngrams(order))
    ngrams = materialize(occurrences.groupBy("gram").agg(count("*").alias("uses")))
    suffixes = ngrams.select(
        col("gram").alias("whole"), "uses", _explode_suffixes(order).alias("gram")
    )
    weights = skew_aware_left_join(
        suffixes,
        materialize(_smoothing_weights(suffixes, ngram_counts)),
        "gram",
        "asked",
    )
    shortest_first = array_sort(collect_list(struct(length("gram"), *_CLASSES)))

    def log_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, step: Column) -> Column:
            return step[label]["own"] + step[label]["escape"] * lower_order_prob

        return log(aggregate("steps", lit(1 / (sys.maxunicode + 1)), interpolate))

    backoff_chains = weights.groupBy("whole", "uses").agg(shortest_first.alias("steps"))
    log_ratio = log_probability(BLOCK) - log_probability(ALLOW)
    ngram_scores = materialize(
        backoff_chains.select(
            col("whole").alias("gram"), "uses", log_ratio.alias("ratio")
        )
    )
    scored = skew_aware_left_join(occurrences, ngram_scores, "gram", "uses")
    return scored.groupBy("id").agg(avg("ratio").alias("gap"))


def calibrate(scores: DataFrame) -> Column:
    """Fit a logistic regression on labeled rows and return P(``block``) as a function of ``gap``."""
    labeled = scores.filter(isnotnull("verdict"))
    histogram = labeled.groupBy(
        F.round("gap", _GAP_DECIMAL_PLACES), col("verdict") == BLOCK
    ).count()
    gaps, is_blocked, counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    if is_blocked.all() or not is_blocked.any():
        return lit(0.0)
    intercept, slope = fit_logistic(gaps, is_blocked, counts).tolist()
    return 1 / (1 + exp(-(intercept + slope * col("gap"))))


def _smoothing_weights(query_ngrams: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Compute the Witten-Bell discounted probability and backoff weight of each queried n-gram.

    A context has at most one row per character, which bounds the window partition size.
    """
    queries = query_ngrams.select("gram", lit(1).alias("asked"))
    combined = queries.unionByName(ngram_counts, allowMissingColumns=True).fillna(0)
    totals = combined.groupBy("gram").agg(
        *[F.sum(name).alias(name) for name in ("asked", *_CLASSES)]
    )
    context_window = Window.partitionBy(left("gram", length("gram") - 1))

    def build_weights(label: str) -> Column:
        distinct_chars = count_if(col(label) > 0).over(context_window)
        denominator = F.sum(label).over(context_window) + distinct_chars
        discounted_prob = coalesce(try_divide(label, denominator), lit(0.0))
        backoff_weight = coalesce(try_divide(distinct_chars, denominator), lit(1.0))
        return struct(
            discounted_prob.alias("own"), backoff_weight.alias("escape")
        ).alias(label)

    return totals.select("gram", "asked", *map(build_weights, _CLASSES)).filter(
        "asked > 0"
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into one n-gram ending at each character and one at the end marker."""
    padded = concat(lit(_START * order), "url", lit(_END))
    lookahead_pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded, lookahead_pattern)).alias("gram")


def _explode_suffixes(order: int) -> Column:
    return explode(array(*[right("gram", lit(size)) for size in range(1, order + 2)]))
