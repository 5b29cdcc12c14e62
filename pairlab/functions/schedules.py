"""Cyclical learning-rate schedule (Smith, "Cyclical Learning Rates for
Training Neural Networks", arXiv 1506.01186) as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schedule defaults: lower and upper rate, half-cycle length in batches, decay per batch.
BASE_LR = 1e-4
MAX_LR = 1e-3
STEP_SIZE = 2000
GAMMA = 0.999994
MODES = ("trng1", "trng2", "exp")


def _cycle(i: Column, step: int) -> tuple[Column, Column]:
    cycle = F.floor(F.lit(1.0) + i / F.lit(2.0 * step))
    x = F.abs(i / F.lit(float(step)) - F.lit(2.0) * cycle + F.lit(1.0))
    return cycle, x


def cyclical_rate_custom(i: Column, scale_fn: Callable[[Column], Column], scale_mode: str = "cycle",
                         base: float = BASE_LR, peak: float = MAX_LR, step: int = STEP_SIZE) -> Column:
    """Rate after ``i`` batches with a caller-supplied amplitude scale.

    ``scale_fn`` maps the cycle number (``scale_mode='cycle'``) or the batch
    count (``'iterations'``) to a factor on the triangle's height.
    """
    if scale_mode not in ("cycle", "iterations"):
        raise ValueError(f"unknown scale_mode {scale_mode!r}")
    cycle, x = _cycle(i, step)
    s = scale_fn(cycle if scale_mode == "cycle" else i)
    return F.lit(base) + F.lit(peak - base) * F.greatest(F.lit(0.0), F.lit(1.0) - x) * s


def cyclical_rate(i: Column, mode: str | Column, base: float = BASE_LR, peak: float = MAX_LR,
                  step: int = STEP_SIZE, gamma: float = GAMMA) -> Column:
    """Rate after ``i`` batches in mode ``trng1`` (constant height), ``trng2``
    (height halves each cycle) or ``exp`` (height decays by ``gamma`` per batch).

    ``mode`` may be a literal or a column; an unknown literal mode is an error,
    an unknown mode in a column gives null.
    """
    if isinstance(mode, str):
        if mode not in MODES:
            raise ValueError(f"unknown cyclical mode {mode!r}")
        mode = F.lit(mode)
    cycle, x = _cycle(i, step)
    s = (
        F.when(mode == "trng1", F.lit(1.0))
        .when(mode == "trng2", F.lit(1.0) / F.pow(F.lit(2.0), cycle - F.lit(1)))
        .when(mode == "exp", F.pow(F.lit(gamma), i))
    )
    return F.lit(base) + F.lit(peak - base) * F.greatest(F.lit(0.0), F.lit(1.0) - x) * s
