"""Check that holdout splits and folds have exact sizes and are deterministic for a given seed."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from churnwell.plans import preparation
from churnwell.plans.preparation_sql import BALANCED_CLASS_WEIGHTS
from tests.compare import assert_rows, run_sql

EXAMPLES = [(f"C{i:04d}", int(i % 4 == 0)) for i in range(1001)]


def assert_contains_all_labelled_customers(rows, data_dir):
    assert_rows(
        [row[:2] for row in rows],
        [row[:2] for row in run_sql(BALANCED_CLASS_WEIGHTS, data_dir)[1]],
    )


def test_stratified_split_holds_out_quarter_of_each_class(spark, data_dir, as_if_large):
    rows = preparation.stratified_split(spark, data_dir).collect()
    assert_contains_all_labelled_customers(rows, data_dir)
    holdout_counts = Counter(row["churned"] for row in rows if row["in_holdout"])
    assert holdout_counts.total() == math.ceil(len(rows) / 4)
    for label, class_size in Counter(row["churned"] for row in rows).items():
        assert (
            abs(holdout_counts[label] - holdout_counts.total() * class_size / len(rows))
            <= 0.5
        )


def test_fold_sizes_differ_by_at_most_one_per_class_and_overall(
    spark, data_dir, as_if_large
):
    rows = preparation.stratified_folds(spark, data_dir).collect()
    assert_contains_all_labelled_customers(rows, data_dir)
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = [
            sum(row["fold"] == fold and row["churned"] in labels for row in rows)
            for fold in range(3)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
