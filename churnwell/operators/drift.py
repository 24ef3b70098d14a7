"""Measure feature drift with the population stability index (PSI) over a baseline's quantile bins.

Features are unpivoted to (feature, value) rows and processed together. The bins are fitted once; after that, a sample
of any size needs one scan, which shuffles one row of counts per feature and task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    from_json,
    get,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from churnwell.config import DEFAULT_MONITORING
from churnwell.functions.numbers import array_sum, round_half_up
from churnwell.functions.signals import (
    MIN_BIN_PROPORTION,
    bin_proportions,
    clipped_proportion,
    meets_threshold,
    population_stability_index,
    stability_term,
)
from churnwell.operators.groups import null_safe_join, melt, union_by_name
from churnwell.operators.input_statistics import unpivot_numeric_features
from churnwell.operators.quantiles import approximate_quantiles, exact_quantiles
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from churnwell.session import collect_bounded, materialize

SIDES = ("baseline", "current")

_EDGES_BY_FEATURE = "_edges_by_feature"


@dataclass(frozen=True)
class BinningSettings:
    """Settings for binning numeric features.

    Each combination of the ``segments`` columns gets its own bins. Values and edges are rounded to ``decimals``
    places before comparison, so that floating-point error from interpolation cannot move a value to the next bin.
    ``epsilon`` is the minimum bin proportion. It is also added to the maximum for equal-width bins, so that a
    constant feature has a non-zero range.
    """

    features: Sequence[str] = NUMERIC_INPUTS
    segments: Sequence[str] = ()
    bins: int = 10
    decimals: int | None = 9
    epsilon: float = MIN_BIN_PROPORTION
    approximate: bool = False

    @property
    def keys(self) -> list[str]:
        """The columns that identify one set of bins."""
        return [*self.segments, "feature"]

    def comparable(self, value: Column) -> Column:
        """Round a value or bin edge to the comparison precision."""
        return value if self.decimals is None else round_half_up(value, self.decimals)

    def values(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Unpivot to one row per input row and feature. Non-finite values become null."""
        unpivoted = unpivot_numeric_features(
            df, [*group_cols, *self.segments], self.features
        )
        return unpivoted.withColumn("value", self.comparable(col("value")))

    def edges(self, baseline: DataFrame) -> DataFrame:
        """Compute bin ``edges`` from the distinct quantiles, or use equal-width bins if there are two or fewer."""
        quantile_fn = approximate_quantiles if self.approximate else exact_quantiles
        quantiles_df = quantile_fn(self.values(baseline), self.keys, self.bins)
        low = col("quantiles")[0]
        high = col("quantiles")[self.bins] + self.epsilon
        quantile_edges = array_distinct(transform("quantiles", self.comparable))
        equal_width_edges = transform(
            sequence(lit(0), lit(self.bins)),
            lambda step: self.comparable(low + (high - low) * step / self.bins),
        )
        return quantiles_df.withColumn("equal_width", size(quantile_edges) <= 2).select(
            *self.keys,
            "quantiles",
            "equal_width",
            when(col("equal_width"), equal_width_edges)
            .otherwise(quantile_edges)
            .alias("edges"),
        )

    def histograms(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute the number of finite ``values`` and the per-bin ``counts`` for each group and feature.

        Each input row must have a map from feature to bin edges. Bins include their lower edge, and the last bin also
        includes its upper edge. Out-of-range values are not assigned to a bin.
        """
        value = col("value")
        bin_index = sum(
            when(value >= get("edges", i), 1).otherwise(0) for i in range(1, self.bins)
        )
        in_range = value.between(get("edges", 0), try_element_at("edges", lit(-1)))
        binned = (
            self.values(df, [*group_cols, _EDGES_BY_FEATURE])
            .withColumn("edges", try_element_at(_EDGES_BY_FEATURE, "feature"))
            .withColumn("_bin", when(in_range, least(bin_index, size("edges") - 2)))
        )
        counts = array(*(count_if(col("_bin") == i) for i in range(self.bins)))
        return binned.groupBy(*group_cols, *self.keys).agg(
            count("value").alias("values"), counts.alias("counts")
        )


DEFAULT_BINNING = BinningSettings()


@dataclass(frozen=True)
class Baseline:
    """Bins and histograms of the reference data that later samples are compared against."""

    binning: BinningSettings
    profile: DataFrame
    with_edges: Callable[[DataFrame], DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, binning: BinningSettings = DEFAULT_BINNING) -> Baseline:
        """Fit bins on ``df``. The resulting ``profile`` can be saved and later passed to ``from_profile``."""
        edges = materialize(binning.edges(df))
        with_edges = _build_edge_lookup(edges, binning)
        histograms = _prefix_histogram_columns(
            binning.histograms(with_edges(df)), "baseline"
        )
        return cls(binning, null_safe_join(histograms, edges, binning.keys), with_edges)

    @classmethod
    def from_profile(
        cls, profile: DataFrame, binning: BinningSettings = DEFAULT_BINNING
    ) -> Baseline:
        """Restore a baseline from a saved profile, without needing the data it was fitted on."""
        return cls(binning, profile, _build_edge_lookup(profile, binning))

    def bins(self) -> DataFrame:
        """Return one row per feature and bin, with the bin edges and baseline count."""
        bin_no = col("bin_no")
        return _explode_bins(self.profile).select(
            *self.binning.keys,
            bin_no,
            element_at("edges", bin_no).alias("lower_edge"),
            element_at("edges", bin_no + 1).alias("upper_edge"),
            element_at("baseline_counts", bin_no).alias("baseline_count"),
            "equal_width",
        )

    def histograms(
        self, current: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Compute per-group histograms of a batch or streaming DataFrame using the baseline's bins."""
        return _prefix_histogram_columns(
            self.binning.histograms(self.with_edges(current), group_cols), "current"
        )

    def judge(
        self,
        histograms: DataFrame,
        threshold: float = DEFAULT_MONITORING.psi_threshold,
        how: str = "left",
    ) -> DataFrame:
        """Join ``histograms`` to the baseline profile and add ``psi``, ``drifted`` and ``out_of_range``.

        PSI ignores values outside the baseline's range, so they are counted separately.
        If the baseline has no values, PSI is null and no drift is flagged.
        """
        zero_counts = array_repeat(lit(0).cast("long"), self.binning.bins)
        epsilon = self.binning.epsilon
        joined = (
            null_safe_join(histograms, self.profile, self.binning.keys, how)
            .fillna(0, ["baseline_values", "current_values"])
            .withColumn("current_counts", coalesce("current_counts", zero_counts))
            .withColumns(
                {
                    f"{side}_shares": bin_proportions(col(f"{side}_counts"), epsilon)
                    for side in SIDES
                }
            )
        )
        has_bins = col("edges").isNotNull()
        out_of_range = col("current_values") - array_sum(col("current_counts")).cast(
            "long"
        )
        psi = population_stability_index(col("baseline_shares"), col("current_shares"))
        metrics = joined.withColumns(
            {"out_of_range": when(has_bins, out_of_range), "psi": when(has_bins, psi)}
        )
        return metrics.withColumn("drifted", meets_threshold(col("psi"), threshold))

    def compare(
        self,
        current: DataFrame,
        group_cols: Sequence[str] = (),
        threshold: float = DEFAULT_MONITORING.psi_threshold,
    ) -> DataFrame:
        """Compute drift for every feature in each group of ``current``.

        Without ``group_cols``, the result covers every segment in either the baseline or the current data. If there
        are no segments either, it covers every feature, even when the input is empty.
        """
        if not group_cols and not self.binning.segments:
            null_row = current.sparkSession.range(1, numPartitions=1).select()
            current = union_by_name([current, null_row])
        return self.judge(
            self.histograms(current, group_cols),
            threshold,
            "left" if group_cols else "full",
        )


def compute_drift_by_bin(drift: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Break down the result of ``Baseline.compare`` into each bin's contribution to the PSI."""
    bin_no = col("bin_no")
    metric_cols = [
        f"{side}_{metric}" for metric in ("count", "share") for side in SIDES
    ]
    bin_metrics = _explode_bins(drift).select(
        *group_cols,
        "feature",
        bin_no,
        *(element_at(f"{metric}s", bin_no).alias(metric) for metric in metric_cols),
    )
    return bin_metrics.withColumn(
        "psi_term", stability_term(col("baseline_share"), col("current_share"))
    )


def compute_categorical_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = CATEGORICAL_INPUTS,
    threshold: float = DEFAULT_MONITORING.psi_threshold,
) -> DataFrame:
    """Compute the PSI of categorical features, treating each category as a bin.

    ``unseen_values`` counts the current values that are absent from the baseline, which a model encodes as all zeros.
    """
    sides = dict(zip(SIDES, (baseline, current)))
    samples = union_by_name(
        [df.select(lit(side).alias("_side"), *features) for side, df in sides.items()]
    )
    counts = materialize(
        melt(samples, ["_side"], {name: col(name) for name in features})
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(*(count_if(col("_side") == side).alias(side) for side in sides))
    )
    # One row per feature, so it is small enough to broadcast.
    totals = counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_values") for side in sides)
    )
    proportions = [
        clipped_proportion(col(side), col(f"{side}_values")) for side in sides
    ]
    drift = (
        counts.join(broadcast(totals), "feature")
        .groupBy(*totals.columns)
        .agg(
            F.sum(when(col("baseline") == 0, col("current")).otherwise(0)).alias(
                "unseen_values"
            ),
            F.sum(when(col("baseline_values") > 0, stability_term(*proportions))).alias(
                "psi"
            ),
        )
    )
    return drift.withColumn("drifted", meets_threshold(col("psi"), threshold))


def _build_edge_lookup(
    edges: DataFrame, binning: BinningSettings
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds bin edges to a DataFrame, as a small map literal or, with segments, via a join."""
    if not binning.segments:
        edges_by_feature = dict(
            collect_bounded(
                edges.select("feature", "edges"), len(binning.features), "features"
            )
        )
        edges_literal = from_json(
            lit(json.dumps(edges_by_feature)), "map<string,array<double>>"
        )
        return lambda df: df.withColumn(_EDGES_BY_FEATURE, edges_literal)
    edges_map = map_from_entries(collect_list(struct("feature", "edges"))).alias(
        _EDGES_BY_FEATURE
    )
    segment_edges = broadcast_if_small(
        materialize(edges.groupBy(*binning.segments).agg(edges_map))
    )
    return lambda df: null_safe_join(df, segment_edges, binning.segments)


def _prefix_histogram_columns(histograms: DataFrame, side: str) -> DataFrame:
    return histograms.withColumnsRenamed(
        {"values": f"{side}_values", "counts": f"{side}_counts"}
    )


def _explode_bins(df: DataFrame) -> DataFrame:
    return df.withColumn("bin_no", explode(sequence(lit(1), array_size("edges") - 1)))
