"""URL filtering with explicit allow/block rules and a trained classifier as the fallback.

Only built-in Spark functions are used. Classification requires no shuffle, so data skew by host
needs no special handling.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, as_column
from starsmith.llm.columns import ascii_lower, let
from starsmith.sources.staging import stage

NGRAM_SIZES = (3, 4, 5)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, with `path` as a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _url_part(url: ColumnOrName, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, group), F.lit(""))


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _url_part(url, 2)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the host and path of the longest matching rule, preferring the longer host on ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), len(rule.host))
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            rule.host + rule.path,
        )
        for rule in reversed(sorted_rules)
    )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _hashed_ngrams(part: ColumnOrName, namespace: int, n_buckets: int) -> Column:
    """Hash a string's character n-grams into buckets, after adding start and end markers."""

    def hash_ngrams(padded: Column, size: int) -> Column:
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), n_buckets)
        )

    return let(
        F.concat(F.lit("^"), as_column(part), F.lit("$")),
        lambda padded: F.concat(*(hash_ngrams(padded, size) for size in NGRAM_SIZES)),
    )


def _extract_features(host: ColumnOrName, path: ColumnOrName, n_buckets: int) -> Column:
    buckets = F.concat(
        _hashed_ngrams(host, 0, n_buckets), _hashed_ngrams(path, 1, n_buckets)
    )
    return F.array_distinct(buckets)


def _normalized_feature_value(features: Column) -> Column:
    """Return the value of each active bucket that gives the feature vector unit L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per bucket of hashed n-grams."""

    weights: np.ndarray
    bias: float

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these feature buckets should be blocked."""
        weights = F.from_json(
            F.lit(json.dumps(self.weights.round(5).tolist())), "array<double>"
        )

        def compute_margin(buckets: Column) -> Column:
            weight_sum = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.bias + weight_sum * _normalized_feature_value(buckets)

        return 1 / (1 + F.exp(-let(features, compute_margin)))


def _compute_gradient(train_df: DataFrame, model: UrlModel) -> np.ndarray:
    """Compute the gradient of the total log loss with respect to the weights, then the bias."""
    n_buckets = len(model.weights)
    features = F.col("features")
    errors_df = train_df.select(
        F.array_append(features, n_buckets).alias("buckets"),
        _normalized_feature_value(features).alias("value"),
        (model.probability(features) - F.col("blocked")).alias("error"),
    )
    value = F.when(F.col("bucket") < n_buckets, F.col("value")).otherwise(1.0)
    gradient_df = (
        errors_df.select(F.explode("buckets").alias("bucket"), "value", "error")
        .groupBy("bucket")
        .agg(F.sum(value * F.col("error")))
    )
    gradient = np.zeros(n_buckets + 1)
    for bucket, derivative in gradient_df.collect():
        gradient[bucket] = derivative
    return gradient


def fit_url_model(
    labelled_df: DataFrame,
    n_buckets: int = 1 << 15,
    steps: int = 25,
    l2_penalty: float = 1e-5,
) -> UrlModel:
    """Train on the columns url and blocked (boolean), ignoring rows where either is null.

    Runs `steps` iterations of Nesterov accelerated gradient descent, each one Spark aggregation.
    `l2_penalty` is the regularization strength. Without training data, the model predicts 0.5.
    """
    train_df = stage(
        labelled_df.where(F.isnotnull("url") & F.isnotnull("blocked")).select(
            _extract_features(url_host("url"), url_path("url"), n_buckets).alias(
                "features"
            ),
            F.col("blocked").cast("double"),
        )
    )
    n_examples = train_df.count()
    # With unit-norm features, descent is stable if the weight and bias step sizes sum to 4.
    step_size = np.append(np.full(n_buckets, 3.5), 0.5)
    params = lookahead = np.zeros(n_buckets + 1)
    for step in range(steps if n_examples else 0):
        gradient = (
            _compute_gradient(train_df, UrlModel(lookahead[:-1], float(lookahead[-1])))
            / n_examples
        )
        prev_params = params
        params = lookahead - step_size * (gradient + l2_penalty * lookahead)
        lookahead = params + step / (step + 3) * (params - prev_params)
    return UrlModel(params[:-1], float(params[-1]))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the host, path, rule, block_probability and verdict columns based on `url`.

    `rule` is the longest matching rule, or null. That rule sets the verdict (allow or block), and
    block takes precedence if it is listed with both. If no rule matches, the URL is blocked when
    its probability exceeds `threshold`. A null or malformed URL has an empty host and path.
    """
    parsed_df = pages_df.withColumns({"host": url_host("url"), "path": url_path("url")})
    scored_df = parsed_df.withColumns(
        {
            "rule": _match_longest_rule(F.col("host"), F.col("path"), rules),
            "block_probability": model.probability(
                _extract_features("host", "path", len(model.weights))
            ),
        }
    )
    blocklist = [rule.host + rule.path for rule in rules if rule.verdict == "block"]
    is_blocked = F.when(
        F.isnull("rule"), F.col("block_probability") > threshold
    ).otherwise(F.col("rule").isin(blocklist))
    return scored_df.withColumn(
        "verdict", F.when(is_blocked, "block").otherwise("allow")
    )
