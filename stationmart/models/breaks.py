"""Breakpoint detection on the difference between two sites' daily series. Runs on executors."""

from itertools import pairwise

import numpy as np

# Thresholds for a step change: overlapping days on each side, shift in degrees, and test statistic.
MIN_SEGMENT_DAYS = 10
MIN_SHIFT = 0.5
MIN_STATISTIC = 4.0


def compare_series(
    days: np.ndarray,
    values: np.ndarray,
    other_days: np.ndarray,
    other_values: np.ndarray,
) -> dict:
    """Return the `steps` (`day`, `shift`) in the difference series, and the `first` and `last` possible step day."""
    common_days, indices, other_indices = np.intersect1d(
        days, other_days, assume_unique=True, return_indices=True
    )
    if len(common_days) < 2 * MIN_SEGMENT_DAYS:
        return {"first": None, "last": None, "steps": []}
    differences = _clip_outliers(values[indices] - other_values[other_indices])
    breakpoints = _prune_breakpoints(differences, _binary_segmentation(differences))
    shifts = np.diff([segment.mean() for segment in np.split(differences, breakpoints)])
    steps = [
        {"day": day, "shift": shift}
        for day, shift in zip(common_days[breakpoints].tolist(), shifts.tolist())
    ]
    return {
        "first": int(common_days[MIN_SEGMENT_DAYS]),
        "last": int(common_days[-MIN_SEGMENT_DAYS]),
        "steps": steps,
    }


def _clip_outliers(series: np.ndarray) -> np.ndarray:
    """Clip values to three robust standard deviations around the rolling median, which preserves step changes."""
    rolling_median = np.median(
        np.lib.stride_tricks.sliding_window_view(np.pad(series, 7, mode="reflect"), 15),
        axis=1,
    )
    max_deviation = 3 * 1.4826 * np.median(np.abs(series - rolling_median))
    return np.clip(
        series, rolling_median - max_deviation, rolling_median + max_deviation
    )


def _binary_segmentation(series: np.ndarray, offset: int = 0) -> list[int]:
    """Find candidate breakpoints: take the best split if its shift is large enough, then recurse on both sides."""
    n = len(series)
    k = np.arange(MIN_SEGMENT_DAYS, n - MIN_SEGMENT_DAYS + 1)
    if not len(k):
        return []
    split = int(
        k[
            np.argmax(
                np.abs(np.cumsum(series - series.mean())[k - 1]) / np.sqrt(k * (n - k))
            )
        ]
    )
    if abs(series[split:].mean() - series[:split].mean()) < MIN_SHIFT / 2:
        return []
    right_breakpoints = _binary_segmentation(series[split:], offset + split)
    return [
        *_binary_segmentation(series[:split], offset),
        offset + split,
        *right_breakpoints,
    ]


def _prune_breakpoints(series: np.ndarray, breakpoints: list[int]) -> list[int]:
    """Drop the weakest breakpoint until all adjacent segments differ significantly."""
    while breakpoints:
        t_statistics = [
            _adjusted_t_statistic(before, after)
            for before, after in pairwise(np.split(series, breakpoints))
        ]
        if min(t_statistics) >= MIN_STATISTIC:
            break
        breakpoints.pop(int(np.argmin(t_statistics)))
    return breakpoints


def _adjusted_t_statistic(before: np.ndarray, after: np.ndarray) -> float:
    """Compute a two-sample t statistic, adjusted for the lag-1 autocorrelation of daily weather."""
    shift = abs(after.mean() - before.mean())
    if shift < MIN_SHIFT:
        return shift
    residuals = np.concatenate([before - before.mean(), after - after.mean()])
    variance = max(residuals.var(), 1e-12)
    autocorrelation = np.clip(
        np.mean(residuals[1:] * residuals[:-1]) / variance, 0, 0.9
    )
    variance *= (1 + autocorrelation) / (1 - autocorrelation)
    return shift / np.sqrt(variance * (1 / len(before) + 1 / len(after)))
