"""Strategy parameters.

A :class:`StrategyParams` is a frozen value object.  Numeric fields are plain
Python numbers for one configuration; :func:`tidemark.plans.requests` builds
a variant whose fields are Spark columns so that many configurations run in one
plan (see :class:`ColumnParams`).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StrategyParams:
    """Parameters of the adaptive-volatility breakout strategy.

    The first seven fields are the tunable parameters; the rest are constants
    of the method, exposed so that callers can change them deliberately.
    """

    k_base: float = 2.0          # base band multiplier
    lam: float = 0.15            # sensitivity of the multiplier to the volatility z-score
    rv_window: int = 20          # sessions in the z-score window
    noise_window: int = 15       # sessions in the time-of-day noise window
    train_ratio: float = 0.7     # share of sessions used to fit the target volatility
    max_size: float = 2.0        # cap on position size
    cost_bps: float = 2.0        # cost in basis points per unit of turnover

    bars_per_session: int = 390  # scales a session's return deviation to daily volatility
    epsilon: float = 1e-8        # added to the two volatility denominators
    haircut_threshold: float = 2.0   # size is cut when prev_rv > threshold * target_vol
    haircut_factor: float = 0.5
    entry_start: str = "10:00:00"    # signals count only from this clock time ...
    entry_end: str = "15:30:00"      # ... to this one, both inclusive
    flatten_time: str = "16:00:00"   # the bar stamped exactly here is forced flat
    trading_days: int = 252          # annualisation factor

    # Opt-in variants of the method; the defaults reproduce it exactly.
    session_tz: str | None = None    # None: sessions and clock times are UTC
    stay_flat_after_close: bool = False  # flat on every bar at or after flatten_time
    execution_lag: bool = False      # a position earns the next bar's return

    def with_(self, **changes: Any) -> "StrategyParams":
        return replace(self, **changes)

    @property
    def cost_rate(self) -> float:
        return self.cost_bps / 10000.0


DEFAULT_PARAMS = StrategyParams()


@dataclass(frozen=True)
class ColumnParams:
    """Per-row parameters: every tunable field names a column of the data.

    Window lengths vary per row, so their frames are bounded by the largest
    length present (``max_rv_window``, ``max_noise_window``), which callers
    take from the parameter table.
    """

    max_rv_window: int
    max_noise_window: int
    base: StrategyParams = field(default_factory=StrategyParams)
    k_base: Column = field(default_factory=lambda: F.col("k_base"))
    lam: Column = field(default_factory=lambda: F.col("lam"))
    rv_window: Column = field(default_factory=lambda: F.col("rv_window"))
    noise_window: Column = field(default_factory=lambda: F.col("noise_window"))
    train_ratio: Column = field(default_factory=lambda: F.col("train_ratio"))
    max_size: Column = field(default_factory=lambda: F.col("max_size"))
    cost_bps: Column = field(default_factory=lambda: F.col("cost_bps"))

    def __getattr__(self, name: str) -> Any:
        if name == "base":
            raise AttributeError(name)
        return getattr(self.base, name)

    @property
    def cost_rate(self) -> Column:
        return self.cost_bps / F.lit(10000.0)


def as_col(value: Any) -> Column:
    """A parameter value as a column: literals for numbers, columns as given."""
    return value if isinstance(value, Column) else F.lit(value)


# The standard 36-point sweep: k_base x noise_window x train_ratio x cost_bps.
SWEEP_K_BASE = (1.8, 2.0, 2.2)
SWEEP_NOISE_WINDOW = (10, 15, 20)
SWEEP_TRAIN_RATIO = (0.6, 0.7)
SWEEP_COST_BPS = (0.5, 1.0)

SWEEP_GRID = tuple(
    (k, nw, tr, c)
    for k in SWEEP_K_BASE
    for nw in SWEEP_NOISE_WINDOW
    for tr in SWEEP_TRAIN_RATIO
    for c in SWEEP_COST_BPS
)
