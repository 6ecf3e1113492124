"""A global quantile forecaster, trained on all series in two passes over the history.

It forecasts a correction to last week's load, with a random vector functional-link network (Pao, Park and
Sobajic, 1994): the standardised context feeds the output both directly and through a fixed random hidden layer.
Only the output layer is trained, which is a linear problem. The first pass aggregates its normal equations, and the
second aggregates an error histogram per forecast step to estimate the quantiles. Both aggregates have a fixed size.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.defaults import (
    CONTEXT_HOURS,
    HOURS_PER_DAY,
    HORIZON_HOURS,
    QUANTILE_LEVELS,
    HOURS_PER_WEEK,
)
from wattloom.models.encoding import MIN_SCALE_MW
from wattloom.models.trees import SEED
from wattloom.operators.contexts import packed_blocks
from wattloom.operators.forecasting import Forecaster, make_batch_forecaster
from wattloom.sources.parquet import staged
from wattloom.sources.versions import VersionedOutput

log = logging.getLogger(__name__)

NETWORK_NAME = "quantile-network"
WINDOW_HOURS = CONTEXT_HOURS + HORIZON_HOURS
HIDDEN_UNITS = 64
RIDGE_PENALTY = 100.0

# Error histogram bin count and default range, in plus or minus standard deviations of the context.
ERROR_BINS = 2_000
ERROR_LIMIT = 5.0

_PHASE_PERIODS = (HOURS_PER_DAY, HOURS_PER_WEEK)


def _compute_mean_and_scale(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        contexts.mean(axis=1, keepdims=True),
        contexts.std(axis=1, keepdims=True) + MIN_SCALE_MW,
    )


@dataclass(frozen=True)
class QuantileNetwork:
    """Quantile forecasting network. ``offsets`` holds three error quantiles per step, in standard deviations."""

    hidden: np.ndarray
    output: np.ndarray
    offsets: np.ndarray
    training_values: int = 0
    clipped_values: int = 0

    def activations(self, standardised: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """Return the output layer's inputs: bias, context, cyclical day and week features, and hidden units."""
        phases = 2 * np.pi * origins[:, None] / np.array(_PHASE_PERIODS)
        direct_inputs = np.hstack(
            [np.ones((len(origins), 1)), standardised, np.sin(phases), np.cos(phases)]
        )
        return np.hstack([direct_inputs, np.maximum(direct_inputs @ self.hidden, 0)])

    def __call__(self, contexts: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """Predict as a :data:`~wattloom.operators.forecasting.BatchModel`, with the median as the point forecast."""
        mean, scale = _compute_mean_and_scale(contexts)
        correction = self.activations((contexts - mean) / scale, origins) @ self.output
        quantiles = contexts[:, :HORIZON_HOURS, None] + scale[..., None] * (
            correction[..., None] + self.offsets
        )
        return quantiles[..., [1, 0, 1, 2]]

    def forecaster(self) -> Forecaster:
        return make_batch_forecaster(lambda: self, NETWORK_NAME)

    def save(self, spark: SparkSession, path: str) -> None:
        VersionedOutput(spark, path).publish(
            {name: np.array(value).tolist() for name, value in asdict(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = VersionedOutput(spark, path).latest().items()
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in saved
            }
        )


def _iter_training_examples(
    network: QuantileNetwork, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the activations and targets of all gap-free windows in each packed block."""
    for hours, loads in zip(batch["hours"], batch["loads"]):
        hour_windows = sliding_window_view(hours.values.to_numpy(), WINDOW_HOURS)
        is_contiguous = hour_windows[:, -1] - hour_windows[:, 0] == WINDOW_HOURS - 1
        load_windows = sliding_window_view(loads.values.to_numpy(), WINDOW_HOURS)[
            is_contiguous
        ]
        mean, scale = _compute_mean_and_scale(load_windows[:, :CONTEXT_HOURS])
        contexts, actuals = np.hsplit((load_windows - mean) / scale, [CONTEXT_HOURS])
        targets = actuals - contexts[:, :HORIZON_HOURS]
        yield network.activations(
            contexts, hour_windows[is_contiguous, CONTEXT_HOURS]
        ), targets


def _sum_over_windows(
    blocks: DataFrame,
    network: QuantileNetwork,
    statistic_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum a matrix statistic over all windows: first within each partition, then by matrix row across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic_fn(*example)
            for batch in batches
            for example in _iter_training_examples(network, batch)
        )
        if np.any(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "cells": list(total.astype(np.float64))}
            )

    partial_sums = blocks.mapInArrow(sum_partition, "row BIGINT, cells ARRAY<DOUBLE>")
    rows = dict(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector(col("cells"))))
        .collect()
    )
    return np.array([rows[index].toArray() for index in range(len(rows))])


def _normal_equations(
    limit: float, activations: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [activations.T @ activations, activations.T @ targets.clip(-limit, limit)]
    )


def _error_histograms(
    limit: float, output: np.ndarray, activations: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return an error histogram per step, plus a final column counting targets or errors beyond ``limit``."""
    errors = targets.clip(-limit, limit) - activations @ output
    bins = (
        ((errors + limit) * (ERROR_BINS / (2 * limit)))
        .astype(np.intp)
        .clip(0, ERROR_BINS - 1)
    )
    flat_indices = bins + ERROR_BINS * np.arange(HORIZON_HOURS)
    counts = np.bincount(
        flat_indices.ravel(), minlength=HORIZON_HOURS * ERROR_BINS
    ).reshape(HORIZON_HOURS, ERROR_BINS)
    return np.column_stack(
        [counts, (np.maximum(np.abs(targets), np.abs(errors)) > limit).sum(axis=0)]
    )


def fit_network(
    history: DataFrame, error_limit: float = ERROR_LIMIT
) -> QuantileNetwork:
    """Train on every gap-free 216-hour window. If there are none, the network just repeats last week's load.

    Targets and errors are clipped at ``error_limit`` standard deviations of their context, so that a restart after
    a shutdown cannot dominate the fit. This also bounds the prediction interval, making it narrow after a flat week.
    The network's ``clipped_values`` reports how many of its ``training_values`` were clipped; raise the limit if
    that fraction approaches 10%.
    """
    n_direct_inputs = 1 + CONTEXT_HOURS + 2 * len(_PHASE_PERIODS)
    untrained = QuantileNetwork(
        hidden=np.random.default_rng(SEED).normal(
            0, n_direct_inputs**-0.5, (n_direct_inputs, HIDDEN_UNITS)
        ),
        output=np.zeros((n_direct_inputs + HIDDEN_UNITS, HORIZON_HOURS)),
        offsets=np.zeros((HORIZON_HOURS, len(QUANTILE_LEVELS))),
    )
    with staged(
        packed_blocks(history, WINDOW_HOURS).where(f"size(hours) >= {WINDOW_HOURS}")
    ) as blocks:
        equations = _sum_over_windows(
            blocks.rows, untrained, partial(_normal_equations, error_limit)
        )
        if not equations.size:
            log.warning(
                "no series has %d consecutive known hours, so the network learned nothing",
                WINDOW_HOURS,
            )
            return untrained
        gram, moments = np.hsplit(equations, [-HORIZON_HOURS])
        # Avoid `solve`: in some OpenBLAS builds it deadlocks once the process has forked, as PySpark's has.
        output = np.linalg.lstsq(gram + RIDGE_PENALTY * np.eye(len(gram)), moments)[0]
        counts = _sum_over_windows(
            blocks.rows, untrained, partial(_error_histograms, error_limit, output)
        )
    counts, n_clipped = counts[:, :-1], int(counts[:, -1].sum())
    log.info(
        "%d of %d values were clipped at %g standard deviations",
        n_clipped,
        counts.sum(),
        error_limit,
    )
    cdfs = counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)
    upper_edges = np.linspace(-error_limit, error_limit, ERROR_BINS + 1)[1:]
    offsets = np.array(
        [np.interp(QUANTILE_LEVELS, step_cdf, upper_edges) for step_cdf in cdfs]
    )
    return replace(
        untrained,
        output=output,
        offsets=offsets,
        training_values=int(counts.sum()),
        clipped_values=n_clipped,
    )
