"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. It is trained with
Spark ML and its weights are embedded in the plan as a literal, so inference is one projection of SQL functions.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_GRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _gram_hashes(host: Column, path: Column) -> Column:
    """Hash each distinct character n-gram, treating host and path n-grams as separate features."""

    def hash_ngrams(namespace: str, text: Column, n: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{n}}}))")
        )
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(namespace), ngram))

    url_parts = {"host": host, "path": F.lower(path)}
    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(*part, n)
                for part in url_parts.items()
                for n in _GRAM_LENGTHS
            )
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket, plus an intercept."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        # One string is far faster to send to the JVM than individual numbers, and is constant-folded into an array.
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        logit = F.aggregate(
            _gram_hashes(host, path),
            F.lit(self.intercept),
            # Match the bucket that HashingTF assigns to a 64-bit integer.
            lambda acc, ngram: acc
            + F.get(weights, F.pmod(F.hash(ngram), F.lit(len(self.weights)))),
        )
        return 1 / (1 + F.exp(-logit))


def train_url_model(
    labelled_df: DataFrame, *, buckets: int = 1 << 15, penalty: float = 3e-4
) -> UrlModel:
    """Train the model on ``url`` and boolean ``blocked`` columns, with an L2 ``penalty`` and balanced class weights.

    Rows with a null in either column are ignored, and duplicates are kept. If either class is
    missing, the model predicts the smoothed fraction of blocked rows for every URL, which is 0.5
    for empty input.
    """
    examples = labelled_df.select("url", "blocked").dropna()
    examples = examples.select(
        _gram_hashes(*parse_host_and_path(F.col("url"))).alias("grams"),
        F.col("blocked").cast("double").alias("label"),
    )
    num_blocked, num_allowed = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (num_blocked and num_allowed):
        return UrlModel([0.0], math.log((num_blocked + 1) / (num_allowed + 1)))
    features = HashingTF(
        numFeatures=buckets, inputCol="grams", outputCol="features"
    ).transform(examples)
    weighted_df = features.withColumn(
        "weight", F.when(F.col("label") == 1, num_allowed / num_blocked).otherwise(1.0)
    )
    model = LogisticRegression(
        regParam=penalty, standardization=False, tol=1e-3, weightCol="weight"
    ).fit(weighted_df)
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` columns.

    The longest matching rule takes precedence; ties go to the first one listed. If none matches,
    ``rule`` is null and the verdict is block if the probability exceeds ``threshold``, else allow. A null
    or malformed URL is classified with an empty host and path. Rows are classified independently, with
    no length limit, so duplicates are kept and empty input gives empty output.
    """
    host, path = parse_host_and_path(F.col(url))
    rule_name = rule_verdict = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.name)):
        matches = rule.fits(F.col("host"), F.col("path"))
        rule_name = F.when(matches, rule.name).otherwise(rule_name)
        rule_verdict = F.when(matches, rule.verdict).otherwise(rule_verdict)
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumns(
            {
                "rule": rule_name,
                "block_probability": model.block_probability(
                    F.col("host"), F.col("path")
                ),
            }
        )
        .withColumn("verdict", F.coalesce(rule_verdict, model_verdict))
    )
