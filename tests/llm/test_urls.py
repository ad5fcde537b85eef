"""Tests for URL filtering. All URLs are synthetic."""

import random
from collections import Counter

import pytest

from cotejo.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlFilter,
    apply_rules,
    lexical_features,
)
from tests.llm.corpora import generate_text, collect_rows, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, verdict string"
RULES = [
    UrlRule(ALLOW, "test", "/"),
    UrlRule(BLOCK, "shop.test", "/ads/"),
    UrlRule(ALLOW, "test", "/ads/fair/"),
]


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def labelled_url(seed):
    rng = random.Random(seed)
    if seed % 3:
        return (
            f"https://www.{generate_text(seed, 1)}.test/{generate_text(seed, 3).replace(' ', '/')}",
            ALLOW,
        )
    if seed % 2:
        return (
            f"https://www.{generate_text(seed, 1)}.spam/{generate_text(seed, 3).replace(' ', '/')}",
            BLOCK,
        )
    return (
        f"http://{rng.getrandbits(48):x}.test/go?id={rng.getrandbits(30)}&to={seed}",
        BLOCK,
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://A.Shop.TEST/ads/É?x=/y#z": (
            "a.shop.test",
            "/ads/É",
            "shop.test/ads/",
            BLOCK,
        ),
        "http://shop.test/ads/fair/1": (
            "shop.test",
            "/ads/fair/1",
            "shop.test/ads/",
            BLOCK,
        ),
        "http://workshop.test/ads/": ("workshop.test", "/ads/", "test/", ALLOW),
        "http://shop.test/ADS/": ("shop.test", "/ADS/", "test/", ALLOW),
        "http://É.test?next=http://shop.test/ads/": ("É.test", "", None, None),
        "http://shop.test:80/ads/": ("shop.test:80", "/ads/", None, None),
        "a://b://c\n/d": ("b:", "//c\n/d", None, None),
        "shop.test/ads/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = collect_rows(
        apply_rules(pages(spark, expected), RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {row[0]: row[1:] for row in rows} == expected


def test_lexical_features_match_hand_computed_values(spark):
    url_row, null_row = lexical_features(
        pages(spark, ["x://aa-1.bcd/ab/12.html?p=1&q#7", None])
    ).collect()
    assert (
        url_row.length,
        url_row.host_depth,
        url_row.path_depth,
        url_row.parameters,
    ) == (31, 2, 2, 2)
    assert (
        url_row.valued_parameters,
        url_row.suffix_length,
        url_row.extension_length,
    ) == (1, 3, 4)
    assert (url_row.digit_ratio, url_row.host_entropy) == pytest.approx((5 / 31, 2.75))
    assert set(null_row[1:]) == {0}


@pytest.fixture(scope="module")
def trained(cramped):
    examples = [*map(labelled_url, range(400)), labelled_url(1)]
    examples += [(None, ALLOW), ("http://a.test/", None), ("x", "maybe")]
    labelled_df = with_conflicting_columns(
        cramped.createDataFrame(examples, LABELLED_URL_SCHEMA)
    )
    return UrlFilter.train(labelled_df, max_labelled=300, trees=3)


def test_model_classifies_unseen_urls_by_lexical_features_and_suffix(cramped, trained):
    unseen = dict(map(labelled_url, range(1000, 1200)))
    predictions = dict(
        collect_rows(trained.judge(pages(cramped, unseen)), "url", "verdict")
    )
    assert sum(
        predictions[url] == verdict for url, verdict in unseen.items()
    ) >= 0.98 * len(unseen)


def test_rules_override_model_and_edge_case_rows_are_preserved(cramped, trained):
    suspicious_url, _ = labelled_url(6000)
    urls = [
        suspicious_url,
        suspicious_url,
        None,
        "",
        "http://long.example/" + "aé1/" * 30_000,
    ]
    classified_df = trained.judge(pages(cramped, urls), RULES)
    assert classified_df.columns == [
        *pages(cramped, urls).columns,
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    rows = classified_df.collect()
    assert Counter(row.url for row in rows) == Counter(urls)
    assert all(
        row.verdict in (ALLOW, BLOCK) and row.features == "theirs" for row in rows
    )
    assert all(
        row.verdict == ALLOW and row.block_score > 0.5
        for row in rows
        if row.url == suspicious_url
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [([], ALLOW), ([("a://b", BLOCK), ("a://b", ALLOW)], BLOCK)],
)
def test_degenerate_labels_produce_constant_classifier(spark, labelled, verdict):
    constant_filter = UrlFilter.train(
        spark.createDataFrame(labelled, LABELLED_URL_SCHEMA)
    )
    assert collect_rows(
        constant_filter.judge(pages(spark, ["http://c.test/"])), "verdict"
    ) == [(verdict,)]
    assert constant_filter.judge(pages(spark, [])).collect() == []
