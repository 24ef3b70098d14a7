"""Brute-force reference implementations of the library's computations, written without Spark."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime

import numpy as np

_CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*)"|((?:(?!\r\n)[^,\n])*))(,|\r\n|\n|\Z)'
)


def parse_csv_records(content: bytes, encoding: str | None) -> list[list[str]] | None:
    """Parse CSV bytes into records, header first. Return ``None`` if decoding fails."""
    try:
        text = content.decode(encoding or "utf-8").removeprefix("\ufeff")
    except (UnicodeError, LookupError):
        return None
    records, fields = [], []
    for match in _CSV_FIELD_PATTERN.finditer(text):
        quoted, unquoted, delimiter = match.groups()
        if fields or unquoted != "" or delimiter == ",":
            fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if fields and delimiter != ",":
            records, fields = [*records, fields], []
    return records


def parse(text: str | None, type_name: str):
    """Parse text as the given Spark type. Return ``None`` if it is missing or invalid."""
    pattern, convert = {
        "string": (r"(?s).+", str),
        "int": (r"[+-]?[0-9]+", int),
        "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", float),
        "boolean": (r"(?i)true|false", lambda value: value.lower() == "true"),
        "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?",
            datetime.fromisoformat,
        ),
    }[type_name]
    try:
        return convert(text) if re.fullmatch(pattern, text or "") else None
    except ValueError:
        return None


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC as the fraction of all positive-negative pairs ranked correctly, counting ties as half."""
    is_positive = np.array(labels) == 1
    values = np.array(scores)
    score_diffs = values[is_positive][:, None] - values[~is_positive]
    return (
        float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)
        if score_diffs.size
        else None
    )


def compute_psi(
    baseline: Sequence[float], current: Sequence[float], deciles: Sequence[float]
) -> float:
    """Compute the population stability index (PSI), using the deciles as bin edges."""
    edges = sorted(set(deciles))
    histogram_kwargs = (
        {"bins": edges}
        if len(edges) > 2
        else {"bins": 10, "range": (edges[0], edges[-1] + 1e-6)}
    )
    baseline_hist, current_hist = (
        np.histogram(sample, **histogram_kwargs)[0] for sample in (baseline, current)
    )
    baseline_hist, current_hist = (
        np.maximum(counts / (counts.sum() or 1), 1e-6)
        for counts in (baseline_hist, current_hist)
    )
    return float(
        (current_hist - baseline_hist) @ (np.log(current_hist) - np.log(baseline_hist))
    )


def build_design_matrix(
    numeric_features: np.ndarray, categorical_features: Sequence[Sequence[str | None]]
) -> np.ndarray:
    """Build a matrix of imputed, standardised numeric features followed by one-hot encoded categorical features."""
    finite = np.where(np.isfinite(numeric_features), numeric_features, np.nan)
    imputed = np.where(np.isnan(finite), np.nanmedian(finite, axis=0), finite)
    blocks = [
        (imputed - imputed.mean(axis=0))
        / np.where(np.ptp(imputed, axis=0) == 0, 1, imputed.std(axis=0))
    ]
    for column in categorical_features:
        categories = sorted({value for value in column if value is not None})
        mode = max(categories, key=column.count)
        blocks.append(
            [
                [
                    (mode if value is None else value) == category
                    for category in categories
                ]
                for value in column
            ]
        )
    return np.hstack(blocks)


def compute_balanced_logistic_probabilities(
    design_matrix: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit class-balanced L2 logistic regression with Newton's method and return the predicted probabilities."""
    x = np.c_[design_matrix, np.ones(len(design_matrix))]
    weights = c * len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([1.0] * design_matrix.shape[1] + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = (1 + np.tanh(x @ beta / 2)) / 2
        hessian = (x.T * (weights * p * (1 - p))) @ x + penalty
        beta -= (
            np.linalg.solve(hessian, x.T @ (weights * (p - labels)) + penalty @ beta)
            / 2
        )
    return p
