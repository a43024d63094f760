"""tidemark: intraday bar analytics on Spark.

The package turns vendor minute bars (or raw trade ticks, or saved CSV exports)
into a breakout strategy backtest: session features, a daily volatility regime,
a time-of-day noise profile, bands, first-touch signals, positions, costs,
daily profit and loss, equity curves, train/test statistics and parameter
sweeps.  Every step is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, windows and aggregates, so the same code runs on one symbol
or on many thousands of symbols and parameter sets in one job.  A Structured
Streaming path turns live bar polls into target positions and order intents.
"""

from tidemark.params import StrategyParams, DEFAULT_PARAMS, SWEEP_GRID

__all__ = ["StrategyParams", "DEFAULT_PARAMS", "SWEEP_GRID"]
