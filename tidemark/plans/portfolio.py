"""All symbols as one portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import so_far
from tidemark.operators import metrics as met
from tidemark.operators.features import SERIES
from tidemark.plans.backtest import REPORT_PARAMS, Backtest
from tidemark.plans.tables import clean_bars
from tidemark.session import new_output_dir


def equal_weight_days(sessions: DataFrame) -> DataFrame:
    """Per date the mean P&L of the series that traded, how many there were and how many entered.

    ``sessions`` are rows of :func:`tidemark.operators.metrics.session_summary`."""
    return sessions.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.sum("has_entry").cast("bigint").alias("n_entered"),
        F.avg("daily_pnl").alias("portfolio_pnl"),
    )


def with_drawdown(days: DataFrame, value: str = "portfolio_pnl", keys: Sequence[str] = ()) -> DataFrame:
    """``equity_curve``, the running product of one plus ``value``, and ``drawdown``, how far it is
    below its highest point so far, the starting capital of 1 included.

    The window holds one row per date (and per combination of ``keys``)."""
    w = so_far(Window.partitionBy(*keys, F.lit(1)).orderBy("date"))
    days = days.withColumn("equity_curve", F.product(F.lit(1.0) + F.col(value)).over(w))
    peak = F.greatest(F.max("equity_curve").over(w), F.lit(1.0))
    return days.withColumn("drawdown", F.col("equity_curve") / peak - 1.0)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest of all symbols with each day's capital split equally among those that trade.

    The days are stored, with their overall statistics and a CSV file of the equity
    curve beside them."""
    run = Backtest(clean_bars(spark, data_dir, dated=True), REPORT_PARAMS, materialize=True, dated=True)
    out = new_output_dir(spark, "portfolio_backtest")
    with_drawdown(equal_weight_days(run.sessions)).write.parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    met.performance_stats(days, [], value="portfolio_pnl").write.parquet(f"{out}/stats")
    curve = days.select("date", "portfolio_pnl", "equity_curve").coalesce(1).sortWithinPartitions("date")
    curve.write.option("header", "true").csv(f"{out}/equity_csv")
    return days.select("date", "n_symbols", "n_entered", "portfolio_pnl", "equity_curve", "drawdown")
