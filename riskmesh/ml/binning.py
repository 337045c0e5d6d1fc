"""Quantile binning for numeric features.

Values are first quantised to fixed *steps* on a logarithmic scale. Per-step counts are additive, so
unlike a quantile sketch they produce the same bins regardless of how the rows are partitioned.
Step 0 and bin 0 are reserved for missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

MAX_BINS = 64

_STEPS_PER_LOG_UNIT = 256
_MAX_ABS_STEP = 24 * _STEPS_PER_LOG_UNIT
NUM_STEPS = 2 * _MAX_ABS_STEP + 2


def quantise(inputs: pa.Array, num_features: int) -> np.ndarray:
    """Quantise an Arrow list column with `num_features` values per row to `steps[feature, row]`."""
    values = inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T
    scaled = np.rint(np.sign(values) * np.log1p(np.abs(values)) * _STEPS_PER_LOG_UNIT)
    steps = np.clip(scaled, -_MAX_ABS_STEP, _MAX_ABS_STEP) + _MAX_ABS_STEP + 1
    return np.nan_to_num(steps).astype(np.uint16, order="C")


def count_steps(steps: np.ndarray) -> np.ndarray:
    """Return row counts indexed by `[feature, step]`."""
    return np.array(
        [np.bincount(feature_steps, minlength=NUM_STEPS) for feature_steps in steps]
    )


def choose_bin_borders(counts: np.ndarray) -> list[int]:
    """Return the inclusive upper border of every bin but the last, midway between observed steps."""
    observed_steps = np.flatnonzero(counts[1:]) + 1
    midpoints = (observed_steps[:-1] + observed_steps[1:]) // 2
    if len(midpoints) > MAX_BINS - 2:
        cum_counts = counts[observed_steps].cumsum()
        quantile_indices = np.searchsorted(
            cum_counts, np.arange(1, MAX_BINS - 1) / (MAX_BINS - 1) * cum_counts[-1]
        )
        midpoints = midpoints[
            np.unique(np.minimum(quantile_indices, len(midpoints) - 1))
        ]
    return [0, *midpoints.tolist()]


def to_bins(steps: np.ndarray, borders: Sequence[Sequence[int]]) -> np.ndarray:
    """Map `steps[feature, row]` to `bins[feature, row]`."""
    lookup_tables = (
        np.searchsorted(feature_borders, np.arange(NUM_STEPS)).astype(np.uint8)
        for feature_borders in borders
    )
    return np.array(
        [table[feature_steps] for table, feature_steps in zip(lookup_tables, steps)]
    )
