"""URL filter tests. All URLs are synthetic."""

import math
import sys
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from starmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    count_ngrams,
    classify_urls,
    likelihood_gaps,
)
from tests.llm.support import table, random_words
from tests.support import collect_sorted

RULES = [
    Rule(ALLOW, "test"),
    Rule(BLOCK, "a.test", "/ads/"),
    Rule(ALLOW, "a.test", "/ads/"),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def witten_bell_score(training_urls, url, order):
    """Return the mean log-probability of a URL's characters, including the end marker."""

    def iter_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        for i in range(order, len(padded)):
            yield [padded[i - size : i] for size in range(order + 1)], padded[i]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for text in training_urls for ngram in iter_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    log_likelihood = 0
    for contexts, character in iter_ngrams(url):
        probability = 1 / (sys.maxunicode + 1)
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_likelihood_gaps_match_reference_implementation(spark):
    urls_by_label = {
        ALLOW: [f"http://{word}.test/news" for word in random_words(1, 150)],
        BLOCK: ["http://x.test/ads/🙂", "ads\nads"],
        None: ["", "http://ka.test/ads/🙂🙂", "Z"],
    }
    rows = [(url, verdict) for verdict, urls in urls_by_label.items() for url in urls]
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    urls_df = spark.createDataFrame(indexed_rows, ["id", "url", "verdict"])
    actual = collect_sorted(
        likelihood_gaps(urls_df.filter("id >= 148"), count_ngrams(urls_df, 3), 3)
    )
    assert [gap for _, gap in actual] == pytest.approx(
        [
            witten_bell_score(urls_by_label[BLOCK], url, 3)
            - witten_bell_score(urls_by_label[ALLOW], url, 3)
            for url, _ in rows[148:]
        ]
    )


def test_urls_matching_no_rule_are_classified_by_similarity(spark):
    def make_url(page_id, host):
        return f"https://{host}/{'ads/win-cash' if page_id % 4 == 0 else 'news/story'}-{page_id}"

    rows = [(n, make_url(n, "a.test" if n < 400 else "b.invalid")) for n in range(480)]
    unmatched_rows = collect_sorted(
        classify_urls(make_pages_df(spark, rows), RULES).filter("rule IS NULL")
    )
    assert [row[4] for row in unmatched_rows] == [BLOCK, ALLOW, ALLOW, ALLOW] * 20
    assert all((row[6] > 0.5) == (row[4] == BLOCK) for row in unmatched_rows)


def test_edge_case_urls_are_parsed_matched_and_allowed_by_default(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "a.test/ads/": ("", "", None, ALLOW),
        "http://a.test?/ads/": ("a.test", "", None, ALLOW),
        "http://contest/": ("contest", "/", None, ALLOW),
        "http://a.test:80/ads/": ("a.test:80", "/ads/", None, ALLOW),
        "x://É.A.Test/ads/#y://z": ("É.a.test", "/ads/", "a.test/ads/", BLOCK),
        "data://b/?" + "long" * 30_000: ("b", "/", None, ALLOW),
    }
    rows = [(None, ""), *enumerate(expected), *[(9, "")] * 2]
    actual = collect_sorted(classify_urls(make_pages_df(spark, rows), RULES))
    assert [row[:5] for row in actual] == [
        (page_id, *expected[url]) for page_id, url in rows
    ]
    assert all(math.isfinite(row[5]) for row in actual)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), []).collect() == []
