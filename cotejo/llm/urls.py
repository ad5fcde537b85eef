"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees when no rule matches.

The model needs only the URL string, so it can classify unlisted hosts before anything is fetched.
Feature extraction, training and scoring all run in the JVM.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from cotejo.llm.tables import bounded_sample, row_struct, unpack_row_with_fields
from cotejo.llm.tasks import stored
from cotejo.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = (col("host") == self.host) | col("host").endswith(
            f".{self.host}"
        )
        return host_matches & col("path").startswith(self.path)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Match each `url` against `rules`, adding or replacing the `host`, `path`, `rule` and `verdict` columns.

    `rule` and `verdict` are null if no rule matches. The host follows the first "://" and is ASCII-lowercased.
    Host and path are empty if the URL is null or has no "://". The longest matching rule takes precedence, with
    ties going to the one listed first.
    """
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(str(rule)))):
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(rule.fits(), rule_struct).otherwise(best_match)
    url_parts = _parse_url(col("url"))
    parsed_df = pages.withColumns(
        {"host": url_parts["host"], "path": url_parts["path"]}
    )
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


@dataclass(frozen=True)
class UrlFilter:
    """URL classifier. With empty or single-class training data, `trees` is None and all URLs score `blocked_share`."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def train(
        cls, df: DataFrame, max_labelled: int = 200_000, trees: int = 20, depth: int = 4
    ) -> Self:
        """Train on (`url`, `verdict`) rows, fitting the trees on a hash sample of at most `max_labelled` distinct URLs.

        Total and blocked counts per host suffix are computed before sampling. URLs are deduplicated and labelled
        as blocked if at least half of their verdicts are "block". Verdicts other than "allow" and "block" are
        ignored, as are other columns. If there are no labels, the model allows every URL.
        """
        by_url = df.filter(col("verdict").isin(ALLOW, BLOCK)).groupBy(
            _parse_url(col("url"))["url"].alias("url")
        )
        is_blocked = avg((col("verdict") == BLOCK).cast("int")) >= 0.5
        examples_df = stored(
            by_url.agg(is_blocked.cast("double").alias("label")).withColumns(
                _parse_url(col("url"))
            )
        )
        count_exprs = [
            count("*").alias("suffix_urls"),
            F.sum("label").alias("suffix_blocked"),
        ]
        suffix_counts_df = stored(examples_df.groupBy("suffix").agg(*count_exprs))
        n_urls, n_blocked = examples_df.agg(*count_exprs).first()
        baseline = cls(None, suffix_counts_df, n_blocked / n_urls if n_urls else 0.0)
        if baseline.blocked_share in (0, 1):
            return baseline

        sample_df = baseline._with_features(
            stored(bounded_sample(examples_df, "url", max_labelled))
        )
        n_tasks = min(n_urls, max_labelled) // EXAMPLES_PER_TASK + 1
        train_df = (
            stored(sample_df.select("url", "features", "label"))
            .coalesce(n_tasks)
            .sortWithinPartitions("url")
        )
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0, checkpointInterval=-1
        )
        return cls(classifier.fit(train_df), suffix_counts_df, baseline.blocked_share)

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Run `apply_rules` and add `block_score`. URLs matching no rule are blocked if they score above `threshold`.

        All rows are preserved, including duplicates. Null URLs are scored as empty, and long URLs are not truncated.
        """
        verdicts_df = apply_rules(pages, rules)
        url_parts = _parse_url(col("url"))
        df = verdicts_df.select(
            row_struct(), *(part.alias(name) for name, part in url_parts.items())
        )
        score = lit(self.blocked_share)
        if self.trees:
            df = self.trees.transform(self._with_features(df))
            score = vector_to_array(col("probability"))[1]
        verdict = coalesce(
            "row.verdict", when(score > threshold, BLOCK).otherwise(ALLOW)
        )
        return unpack_row_with_fields(df, {"verdict": verdict, "block_score": score})

    def _with_features(self, urls_df: DataFrame) -> DataFrame:
        n_urls = coalesce("suffix_urls", lit(0))
        n_blocked = coalesce("suffix_blocked", lit(0))
        suffix_features = [
            log1p(n_urls),
            (n_blocked + self.blocked_share) / (n_urls + 1),
        ]
        features = array(
            [
                feature.cast("double")
                for feature in [*_lexical_features().values(), *suffix_features]
            ]
        )
        return lookup(urls_df, self.suffixes, ["suffix"]).withColumn(
            "features", array_to_vector(features)
        )


def lexical_features(pages: DataFrame) -> DataFrame:
    """Return each `url` with the lexical features used by the model, for inspection."""
    features = (feature.alias(name) for name, feature in _lexical_features().items())
    return pages.withColumns(_parse_url(col("url"))).select("url", *features)


def _parse_url(url: Column) -> dict[str, Column]:
    url = coalesce(url, lit(""))
    host = translate(
        regexp_extract(url, HOST_PATH_QUERY, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return {
        "url": url,
        "host": host,
        "path": regexp_extract(url, HOST_PATH_QUERY, 2),
        "query": regexp_extract(url, HOST_PATH_QUERY, 3),
        "suffix": substring_index(substring_index(host, ".", -1), ":", 1),
    }


def _lexical_features() -> dict[str, Column]:
    def count_matches(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern))

    def digit_ratio(col_name: str) -> Column:
        return count_matches(col_name, "[0-9]") / greatest(length(col_name), lit(1))

    return {
        "length": length("url"),
        "host_length": length("host"),
        "path_length": length("path"),
        "query_length": length("query"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "path_digit_ratio": digit_ratio("path"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "path_entropy": _entropy("path"),
        "parameters": count_matches("query", "[^&]+"),
        "valued_parameters": count_matches("query", "=[^&]+"),
        "host_hyphens": count_matches("host", "-"),
        "path_vowels": count_matches("path", "[aeiouAEIOU]"),
        "suffix_length": length("suffix"),
        "extension_length": length(regexp_extract("path", r"\.([A-Za-z0-9]++)\z", 1)),
    }


def _entropy(col_name: str) -> Column:
    """Return the Shannon entropy of a string column, in bits per character.

    Sorting groups equal characters into runs, so each count is the difference between consecutive run end offsets.
    """

    def compute_entropy(sorted_chars: Column) -> Column:
        n_chars = greatest(size(sorted_chars), lit(1))
        run_ends = transform(
            sorted_chars,
            lambda x, i: when(~x.eqNullSafe(get(sorted_chars, i + 1)), i + 1),
        )

        def add_run(acc: Column, end: Column) -> Column:
            probability = (end - acc["end"]) / n_chars
            return struct(
                end.alias("end"),
                (acc["bits"] - probability * log2(probability)).alias("bits"),
            )

        initial = struct(lit(0).alias("end"), lit(0.0).alias("bits"))
        return aggregate(array_compact(run_ends), initial, add_run)["bits"]

    # Wrap the characters in a single-element array so the sort is evaluated once rather than at every reference.
    return transform(
        array(sort_array(regexp_extract_all(col_name, lit("(?s)."), 0))),
        compute_entropy,
    )[0]
