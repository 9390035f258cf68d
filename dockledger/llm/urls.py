"""Rule-based URL filtering, with a fallback classifier trained on the rule-labelled URLs."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    tanh,
    translate,
    when,
)

from dockledger.llm.batches import map_column_batches
from dockledger.llm.logistic import SparseDesignMatrix, fit_logistic
from dockledger.llm.rows import in_fold
from dockledger.llm.url_model import UrlModel, fit_url_model

# Bin width of the calibration histogram. Smoothing bounds the range of the log ratios.
_LOG_RATIO_BIN_WIDTH = 1 / 256


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lower-case ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one, such as ``example.net/en/``."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the matching ``rule`` with its ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lower-cased. The path
    continues to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest
    matching rule applies, with ties broken by list order. If none matches, rule and verdict are null.
    """
    url, pattern = coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)"
    host = translate(regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    pages = pages.withColumns({"host": host, "path": regexp_extract(url, pattern, 2)})
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matched_rule_field(field: str) -> Column:
        values = (
            when(_matches_rule(rule), getattr(rule, field)) for rule in sorted_rules
        )
        return coalesce(*values, lit(None).cast("string"))

    return pages.withColumns(
        {
            "rule": get_matched_rule_field("name"),
            "verdict": get_matched_rule_field("verdict"),
        }
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], block_threshold: float = 0.5
) -> DataFrame:
    """Run `apply_rules`, then give every URL a ``verdict``, ``log_ratio`` and ``block_chance``.

    Rule-labelled rows are split by URL: 80% train a `UrlModel`, and the held-out 20% calibrate its
    log ratio to a block probability. A URL that matches no rule is blocked if that probability
    exceeds ``block_threshold``. If either split lacks one of the two classes, the probability is
    null and unmatched URLs are allowed. A null URL is treated as empty.
    """
    labelled = apply_rules(pages, rules)
    examples = labelled.filter("verdict IS NOT NULL").selectExpr(
        "url", "verdict = 'block' AS rejected"
    )
    is_holdout = in_fold("url", 5, 0)
    model = fit_url_model(examples.filter(~is_holdout))
    block_prob = _calibrate_log_ratio(
        model, examples.filter(is_holdout), col("log_ratio")
    )
    prediction = when(col("block_chance") > block_threshold, "block").otherwise("allow")
    return (
        labelled.withColumn(
            "log_ratio", map_column_batches(labelled, model.log_ratios, "url", "double")
        )
        .withColumn("block_chance", block_prob)
        .withColumn("verdict", coalesce("verdict", prediction))
    )


def _matches_rule(rule: Rule) -> Column:
    host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
    return host_matches & col("path").startswith(rule.path)


def _calibrate_log_ratio(
    model: UrlModel, examples: DataFrame, log_ratio: Column
) -> Column:
    """Apply Platt scaling to ``log_ratio``, fitted on a histogram of all ``examples``."""
    bin_index = F.round(
        map_column_batches(examples, model.log_ratios, "url", "double")
        / _LOG_RATIO_BIN_WIDTH
    )
    histogram = (
        examples.select(bin_index.alias("step"), "rejected")
        .groupBy("step")
        .agg(count_if("rejected"), count("*"))
        .toArrow()
        .sort_by("step")
    )
    bins, rejected, totals = (column.to_numpy() for column in histogram.columns)
    if not (0 < rejected.sum() < totals.sum() and model.gram_counts.any(axis=0).all()):
        return lit(None).cast("double")
    features = np.column_stack([bins * _LOG_RATIO_BIN_WIDTH, np.ones(len(bins))])
    design = SparseDesignMatrix(*np.nonzero(features), features[features != 0])
    slope, intercept = fit_logistic(
        design, rejected, totals, ridge=np.full(2, 0.01)
    ).tolist()
    return (1 + tanh((slope * log_ratio + intercept) / 2)) / 2
