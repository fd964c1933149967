"""Array expressions for channel-blocked signal windows and class-probability vectors.

A window is one flat array: all steps of channel 0, then channel 1, and so on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DoubleType

CHANNELS = 3
STEPS = 151


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_finite(values: Column | str) -> Column:
    """True when no element is NaN, infinite or null."""
    return F.forall(
        _col(values),
        lambda x: x.isNotNull() & ~F.isnan(x) & (x != float("inf")) & (x != float("-inf")),
    )


def has_shape(values: Column | str, channels: int = CHANNELS, steps: int = STEPS) -> Column:
    """True when the array exists and holds ``channels * steps`` values."""
    v = _col(values)
    return v.isNotNull() & (F.size(v) == channels * steps)


def to_sequence(values: Column | str, channels: int = CHANNELS, steps: int = STEPS) -> Column:
    """Channel-blocked flat array to time-major ``[[c0, c1, ...] per step]``.

    ``out[t][c] = flat[c * steps + t]``. Rows of the wrong length must be filtered
    first (``has_shape``), as out-of-range positions raise.
    """
    v = _col(values)
    return F.transform(
        F.sequence(F.lit(0), F.lit(steps - 1)),
        lambda t: F.transform(F.sequence(F.lit(0), F.lit(channels - 1)), lambda c: v[c * steps + t]),
    )


def channel(values: Column | str, c: int, steps: int = STEPS) -> Column:
    """The ``steps`` values of channel ``c``."""
    return F.slice(_col(values), c * steps + 1, steps)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def channel_summary(values: Column | str, c: int, steps: int = STEPS) -> list[Column]:
    """Mean, population deviation, range, mean absolute step and lag-1 autocorrelation of channel ``c``.

    Centred sums are expanded (``sum((x - m)^2) = sum(x^2) - n m^2`` and the like) so
    no per-element function refers to the mean, keeping every sum a single pass. Values
    are taken relative to the channel's first one, which keeps these sums precise and those
    of a constant channel zero.
    """
    base = F.get(_col(values), F.lit(c * steps))
    s = F.transform(channel(values, c, steps), lambda x: x - base)
    total = _sum(s)
    mean = total / steps
    squares = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + x * x)
    ss = F.greatest(squares - total * mean, F.lit(0.0))
    std = F.sqrt(ss / steps)
    rng = F.array_max(s) - F.array_min(s)
    head, tail = F.slice(s, 1, steps - 1), F.slice(s, 2, steps - 1)
    step = _sum(F.zip_with(tail, head, lambda b, a: F.abs(b - a))) / (steps - 1)
    products = _sum(F.zip_with(head, tail, lambda a, b: a * b))
    first, last = F.get(s, 0), F.get(s, steps - 1)
    cross = products - mean * ((total - last) + (total - first)) + (steps - 1) * mean * mean
    lag1 = F.when(ss == 0, F.lit(0.0)).otherwise(cross / ss)
    return [mean + base, std, rng, step, lag1]


def window_features(values: Column | str, channels: int = CHANNELS, steps: int = STEPS) -> Column:
    """The five channel summaries of every channel, channel by channel, as one array."""
    return F.array(*[f for c in range(channels) for f in channel_summary(values, c, steps)])


def argmax_position(probs: Column | str) -> Column:
    """0-based position of the largest value, the first one winning ties."""
    p = _col(probs)
    return F.array_position(p, F.array_max(p)) - 1


def window_spectra(values: Column | str, channels: int = CHANNELS, bins=range(1, 13), steps: int = STEPS) -> Column:
    """``log(1 + |DFT_f|^2)`` of every channel (mean removed) for frequency ``bins``, channel by channel.

    A vectorised pandas function: each Arrow batch of windows becomes one
    ``(rows, channels, steps)`` array and one FFT call. Rows must have the full
    length (filter with ``has_shape`` first).
    """
    picked = list(bins)

    @F.pandas_udf(ArrayType(DoubleType()))
    def spectra(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(col.to_numpy()).astype(np.float64).reshape(len(col), channels, steps)
        x = x - x.mean(axis=2, keepdims=True)
        power = np.abs(np.fft.rfft(x, axis=2)[:, :, picked]) ** 2
        return pd.Series(list(np.log1p(power).reshape(len(col), -1)))

    return spectra(_col(values))


