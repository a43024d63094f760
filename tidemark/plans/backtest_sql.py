"""Reference SQL for the backtest queries, written for DuckDB over the input
tables registered as views under their names (``minute_bars``, ...).

It states each result declaratively, in one engine-independent form, and
the test suite compares every Spark query with it.  The constants below are
assembled from one pipeline of common table expressions; each selects from
the stage it names.

NaN is recognised by its text form: DuckDB's ``isnan`` can be folded away
from Parquet column statistics that do not record NaN.
"""

from __future__ import annotations

_CLEAN = """
cleaned AS (
  SELECT symbol, timestamp,
    CASE WHEN open::VARCHAR ILIKE '%nan%' OR open <= 0 THEN NULL ELSE open END AS open,
    CASE WHEN high::VARCHAR ILIKE '%nan%' OR high <= 0 THEN NULL ELSE high END AS high,
    CASE WHEN low::VARCHAR ILIKE '%nan%' OR low <= 0 THEN NULL ELSE low END AS low,
    CASE WHEN close::VARCHAR ILIKE '%nan%' OR close <= 0 THEN NULL ELSE close END AS close,
    CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS volume,
    CASE WHEN trade_count::VARCHAR ILIKE '%nan%' THEN NULL ELSE trade_count END AS trade_count,
    CASE WHEN vwap::VARCHAR ILIKE '%nan%' OR vwap <= 0 THEN NULL ELSE vwap END AS vwap
  FROM minute_bars
),
clean AS (
  SELECT symbol, timestamp, open, high, low, close, volume, trade_count, vwap FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, timestamp
      ORDER BY volume DESC NULLS LAST, trade_count DESC NULLS LAST, close DESC NULLS LAST,
               high DESC NULLS LAST, vwap DESC NULLS LAST, open DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM cleaned WHERE close IS NOT NULL)
  WHERE rn = 1
)"""

_FEATURES = """
cal AS (
  SELECT *, CAST(timezone('{tz}', timestamp) AS DATE) AS date,
         strftime(timezone('{tz}', timestamp), '%H:%M:%S') AS time
  FROM {bars}
),
feat AS (
  SELECT symbol, timestamp, open, high, low, close, volume, trade_count, vwap, date, time,
    CAST(row_number() OVER (PARTITION BY symbol, date ORDER BY timestamp) AS INTEGER) AS minute,
    ln(close) - lag(ln(close)) OVER (PARTITION BY symbol ORDER BY timestamp) AS ret,
    first_value(open IGNORE NULLS) OVER (PARTITION BY symbol, date ORDER BY timestamp
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS open_price
  FROM cal
),
features AS (
  SELECT *, abs(close / open_price - 1e0) AS move_from_open FROM feat
)"""

_REGIME = """
rv AS (
  SELECT symbol, date, stddev_samp(ret) * sqrt(390e0) AS daily_rv, count(ret) AS n_returns
  FROM features GROUP BY symbol, date
),
rv_prev AS (
  SELECT *, lag(daily_rv) OVER (PARTITION BY symbol ORDER BY date) AS prev_rv,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS session_no,
    count(*) OVER (PARTITION BY symbol) AS n_sessions
  FROM rv
),
rv_roll AS (
  SELECT *,
    CASE WHEN count(prev_rv) OVER w = {rv_window} THEN avg(prev_rv) OVER w END AS rv_roll_mean,
    CASE WHEN count(prev_rv) OVER w = {rv_window} THEN stddev_samp(prev_rv) OVER w END AS rv_roll_sd,
    CASE WHEN session_no <= floor(n_sessions * {train_ratio}e0) THEN 'train' ELSE 'test' END AS split
  FROM rv_prev
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN {rv_back} PRECEDING AND CURRENT ROW)
),
targets AS (
  SELECT symbol, median(prev_rv) FILTER (WHERE split = 'train') AS target_vol FROM rv_roll GROUP BY symbol
),
regime0 AS (
  SELECT r.*, t.target_vol,
    (r.prev_rv - r.rv_roll_mean) / (r.rv_roll_sd + 1e-8) AS vol_zscore
  FROM rv_roll r LEFT JOIN targets t USING (symbol)
),
regime AS (
  SELECT *, {k_base}e0 * exp({lam}e0 * vol_zscore) AS k_adaptive,
    CASE WHEN target_vol IS NOT NULL AND prev_rv IS NOT NULL
         THEN least(target_vol / (prev_rv + 1e-8), {max_size}e0) END AS pos_size_capped,
    coalesce(prev_rv > 2e0 * target_vol, false) AS haircut,
    CASE WHEN target_vol IS NOT NULL AND prev_rv IS NOT NULL
         THEN least(target_vol / (prev_rv + 1e-8), {max_size}e0) END
      * CASE WHEN coalesce(prev_rv > 2e0 * target_vol, false) THEN 0.5e0 ELSE 1e0 END AS pos_size
  FROM regime0
)"""

_STRATEGY = """
slots AS (
  SELECT symbol, minute, date, avg(move_from_open) AS move FROM features GROUP BY symbol, minute, date
),
noise AS (
  SELECT symbol, minute, date, move,
    CASE WHEN count(move) OVER w = {noise_window} THEN avg(move) OVER w END AS avg_move_ext
  FROM slots
  WINDOW w AS (PARTITION BY symbol, minute ORDER BY date ROWS BETWEEN {noise_back} PRECEDING AND CURRENT ROW)
),
banded AS (
  SELECT f.*, r.k_adaptive, r.pos_size, r.vol_zscore, n.avg_move_ext,
    f.open_price * (1e0 + r.k_adaptive * n.avg_move_ext) AS upper_ext,
    f.open_price * (1e0 - r.k_adaptive * n.avg_move_ext) AS lower_ext
  FROM features f
  LEFT JOIN regime r USING (symbol, date)
  LEFT JOIN noise n USING (symbol, date, minute)
),
surv AS (
  SELECT *,
    CASE WHEN close > upper_ext THEN 1e0 WHEN close < lower_ext THEN -1e0 END AS breakout
  FROM banded WHERE avg_move_ext IS NOT NULL AND k_adaptive IS NOT NULL
),
sig AS (
  SELECT *, CASE WHEN time BETWEEN '10:00:00' AND '15:30:00' THEN breakout END AS raw_signal FROM surv
),
touch AS (
  SELECT *,
    CASE WHEN raw_signal IS NOT NULL AND count(raw_signal) OVER w = 1 THEN raw_signal END AS first_signal,
    coalesce(first_value(raw_signal IGNORE NULLS) OVER w, 0e0) AS held
  FROM sig
  WINDOW w AS (PARTITION BY symbol, date ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
posn AS (
  SELECT *, CASE WHEN {flat_rule} THEN 0e0 ELSE held END AS base_position FROM touch
),
sized AS (
  SELECT *, base_position * pos_size AS position_ext FROM posn
),
traded AS (
  SELECT *,
    {gross_rule} AS gross_ret,
    coalesce(abs(position_ext - lag(position_ext) OVER w), abs(position_ext)) AS trade_ext
  FROM sized
  WINDOW w AS (PARTITION BY symbol, date ORDER BY timestamp)
),
strategy AS (
  SELECT *, trade_ext * ({cost_bps}e0 / 10000e0) AS cost_ext,
    gross_ret - trade_ext * ({cost_bps}e0 / 10000e0) AS strategy_ret_ext
  FROM traded
),
daily AS (
  SELECT symbol, date, coalesce(sum(strategy_ret_ext), 0e0) AS daily_pnl FROM strategy GROUP BY symbol, date
),
daily_split AS (
  SELECT d.symbol, d.date, r.split, d.daily_pnl FROM daily d JOIN regime r USING (symbol, date)
)"""

_DEFAULTS = dict(
    k_base=2.0, lam=0.15, rv_window=20, noise_window=15, train_ratio=0.7, max_size=2.0, cost_bps=2.0,
    tz="UTC", bars="clean", flat_rule="time = '16:00:00'", gross_rule="position_ext * ret",
)
_LAGGED_GROSS = (
    "CASE WHEN row_number() OVER w = 1 THEN 0e0 ELSE lag(position_ext) OVER w * ret END"
)


def _with(stages: str, **overrides) -> str:
    p = {**_DEFAULTS, **overrides}
    p["rv_back"] = p["rv_window"] - 1
    p["noise_back"] = p["noise_window"] - 1
    return "WITH " + stages.format(**p)


def _pipeline(**overrides) -> str:
    return _with(",".join([_CLEAN, _FEATURES, _REGIME, _STRATEGY]), **overrides)


_STATS = """
SELECT {keys}, count(daily_pnl) AS n_days, avg(daily_pnl) AS mean_daily, stddev_samp(daily_pnl) AS std_daily,
  avg(daily_pnl) * 252e0 AS ann_return, stddev_samp(daily_pnl) * sqrt(252e0) AS ann_vol,
  CASE WHEN stddev_samp(daily_pnl) * sqrt(252e0) > 0
       THEN avg(daily_pnl) * 252e0 / (stddev_samp(daily_pnl) * sqrt(252e0)) ELSE 0e0 END AS sharpe
FROM {source} GROUP BY {keys}"""

_SPLIT_STATS = """, split_rows AS (
  SELECT symbol, 'overall' AS split, daily_pnl FROM daily_split
  UNION ALL SELECT symbol, split, daily_pnl FROM daily_split
),
split_stats AS (""" + _STATS.format(keys="symbol, split", source="split_rows") + """
),
labels AS (
  SELECT s.symbol, l.split FROM (SELECT DISTINCT symbol FROM {bars}) s
  CROSS JOIN (VALUES ('overall'), ('train'), ('test')) l(split)
)
SELECT l.symbol, l.split, coalesce(s.n_days, 0) AS n_days, s.mean_daily, s.std_daily, s.ann_return, s.ann_vol,
  coalesce(s.sharpe, 0e0) AS sharpe
FROM labels l LEFT JOIN split_stats s USING (symbol, split)"""

CLEAN_BARS_SQL = _with(_CLEAN) + "\nSELECT * FROM clean"

BARS_SCAN_SQL = CLEAN_BARS_SQL + (
    "\nWHERE timestamp BETWEEN TIMESTAMPTZ '2025-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-02 00:00:00+00'"
)
BARS_TRAILING_RANGE_SQL = CLEAN_BARS_SQL + (
    "\nWHERE timestamp BETWEEN TIMESTAMPTZ '2024-10-15 13:40:00+00' AND TIMESTAMPTZ '2025-10-15 13:40:00+00'"
)
SAMPLE_BARS_SQL = CLEAN_BARS_SQL + (
    "\nWHERE timestamp BETWEEN TIMESTAMPTZ '2025-01-02 00:00:00+00' AND TIMESTAMPTZ '2025-01-05 00:00:00+00'"
)
TRAILING_YEAR_COUNTS_SQL = (
    "SELECT symbol, count(*) AS rows_saved FROM (" + BARS_TRAILING_RANGE_SQL + ") GROUP BY symbol"
)

BAR_COUNT_SQL = _with(_CLEAN) + """
SELECT r.symbol, r.n_rows, coalesce(c.n_bars, 0) AS n_bars
FROM (SELECT symbol, count(*) AS n_rows FROM minute_bars GROUP BY symbol) r
LEFT JOIN (SELECT symbol, count(*) AS n_bars FROM clean GROUP BY symbol) c USING (symbol)"""

HOURLY_BARS_SQL = _with(_CLEAN) + """
SELECT symbol, date_trunc('hour', timezone('UTC', timestamp)) AT TIME ZONE 'UTC' AS timestamp,
  arg_min(open, timestamp) FILTER (WHERE open IS NOT NULL) AS open,
  max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
  sum(volume) AS volume, sum(trade_count) AS trade_count,
  sum(vwap * volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL)
    / nullif(sum(volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL), 0) AS vwap
FROM clean GROUP BY ALL"""

HEAD_TAIL_SQL = _with(_CLEAN) + """
SELECT * FROM (
  SELECT *, 'head' AS "end", CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS INTEGER) AS rank
  FROM clean
  UNION ALL
  SELECT *, 'tail' AS "end", CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS INTEGER) AS rank
  FROM clean)
WHERE rank <= 5"""

INTRADAY_FEATURES_SQL = _with(",".join([_CLEAN, _FEATURES]), **_DEFAULTS) + "\nSELECT * FROM features"
SESSION_CALENDAR_SQL = INTRADAY_FEATURES_SQL.replace("SELECT * FROM features", "SELECT symbol, timestamp, date, time FROM features")
BAR_ORDINAL_SQL = INTRADAY_FEATURES_SQL.replace("SELECT * FROM features", "SELECT symbol, timestamp, date, minute FROM features")
LOG_RETURN_SQL = INTRADAY_FEATURES_SQL.replace("SELECT * FROM features", "SELECT symbol, timestamp, ret FROM features")
SESSION_OPEN_SQL = INTRADAY_FEATURES_SQL.replace(
    "SELECT * FROM features", "SELECT symbol, date, any_value(open_price) AS open_price FROM features GROUP BY symbol, date"
)
MOVE_FROM_OPEN_SQL = INTRADAY_FEATURES_SQL.replace(
    "SELECT * FROM features", "SELECT symbol, timestamp, move_from_open FROM features"
)
SESSION_DATES_SQL = INTRADAY_FEATURES_SQL.replace(
    "SELECT * FROM features",
    "SELECT symbol, date, count(*) AS n_bars, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER)"
    " AS session_no FROM features GROUP BY symbol, date",
)

_P = _pipeline()

REALIZED_VOL_SQL = _P + "\nSELECT symbol, date, daily_rv, n_returns FROM rv"
PREVIOUS_VOL_SQL = _P + "\nSELECT symbol, date, prev_rv FROM regime"
ROLLING_VOL_STATS_SQL = _P + "\nSELECT symbol, date, rv_roll_mean, rv_roll_sd FROM regime"
VOL_ZSCORE_SQL = _P + "\nSELECT symbol, date, vol_zscore FROM regime"
ADAPTIVE_MULTIPLIER_SQL = _P + "\nSELECT symbol, date, k_adaptive FROM regime"
TRAIN_TEST_SPLIT_SQL = _P + "\nSELECT symbol, date, split, session_no FROM regime"
TARGET_VOL_SQL = _P + "\nSELECT symbol, target_vol FROM targets"
POSITION_SIZE_SQL = _P + "\nSELECT symbol, date, pos_size_capped FROM regime"
HIGH_VOL_HAIRCUT_SQL = _P + "\nSELECT symbol, date, haircut, pos_size FROM regime"
DAILY_REGIME_SQL = _P + (
    "\nSELECT symbol, date, split, daily_rv, prev_rv, rv_roll_mean, rv_roll_sd, vol_zscore, k_adaptive,"
    " target_vol, pos_size FROM regime"
)
SLOT_MOVE_SQL = _P + "\nSELECT symbol, minute, date, move FROM slots"
NOISE_PROFILE_SQL = _P + "\nSELECT symbol, minute, date, avg_move_ext FROM noise"
ATTACH_REGIME_SQL = _P + "\nSELECT symbol, timestamp, date, k_adaptive, pos_size, vol_zscore FROM banded"
ATTACH_NOISE_SQL = _P + "\nSELECT symbol, timestamp, minute, avg_move_ext FROM banded"
NOISE_BANDS_SQL = _P + "\nSELECT symbol, timestamp, upper_ext, lower_ext FROM banded"
WARMUP_FILTER_SQL = _P + "\nSELECT symbol, timestamp, date, minute FROM surv"
BREAKOUT_SIGNAL_SQL = _P + "\nSELECT symbol, timestamp, breakout AS raw_signal FROM surv"
ENTRY_WINDOW_SQL = _P + "\nSELECT symbol, timestamp, time, raw_signal FROM sig"
FIRST_TOUCH_SQL = _P + "\nSELECT symbol, timestamp, first_signal FROM touch"
HOLD_POSITION_SQL = _P + "\nSELECT symbol, timestamp, held FROM touch"
FLATTEN_AT_CLOSE_SQL = _P + "\nSELECT symbol, timestamp, base_position FROM posn"
SIZED_POSITION_SQL = _P + "\nSELECT symbol, timestamp, position_ext FROM sized"
GROSS_RETURN_SQL = _P + "\nSELECT symbol, timestamp, gross_ret FROM traded"
TURNOVER_SQL = _P + "\nSELECT symbol, timestamp, trade_ext FROM traded"
NET_RETURN_SQL = _P + "\nSELECT symbol, timestamp, cost_ext, strategy_ret_ext FROM strategy"
STRATEGY_BARS_SQL = _P + (
    "\nSELECT symbol, timestamp, date, time, minute, close, ret, open_price, k_adaptive, pos_size, vol_zscore,"
    " avg_move_ext, upper_ext, lower_ext, raw_signal, first_signal, base_position, position_ext, trade_ext,"
    " cost_ext, strategy_ret_ext FROM strategy"
)
DAILY_PNL_SQL = _P + "\nSELECT symbol, date, daily_pnl FROM daily"
EQUITY_CURVE_SQL = _P + (
    "\nSELECT symbol, date, daily_pnl, product(1e0 + daily_pnl) OVER (PARTITION BY symbol ORDER BY date"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity_curve FROM daily"
)
SPLIT_MEMBERSHIP_SQL = _P + "\nSELECT symbol, date, split, daily_pnl FROM daily_split"
LATEST_TARGET_SQL = _P + """
SELECT symbol, timestamp, date, position_ext FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn FROM strategy) WHERE rn = 1"""
ORDER_INTENTS_SQL = _P + """,
shares AS (
  SELECT symbol, timestamp, CAST(round_even(position_ext, 0) + 0e0 AS BIGINT) AS target_shares
  FROM strategy WHERE position_ext IS NOT NULL
),
delta AS (
  SELECT *, target_shares - coalesce(lag(target_shares) OVER (PARTITION BY symbol ORDER BY timestamp), 0) AS d
  FROM shares
)
SELECT symbol, timestamp, target_shares, CASE WHEN d > 0 THEN 'buy' ELSE 'sell' END AS side, abs(d) AS qty
FROM delta WHERE d <> 0"""

PERFORMANCE_STATS_SQL = _P + _STATS.format(keys="symbol", source="daily")
SPLIT_PERFORMANCE_SQL = _P + _SPLIT_STATS.format(bars="clean")
PNL_DISTRIBUTION_SQL = _P + """
SELECT symbol, count(daily_pnl) AS pnl_count, avg(daily_pnl) AS pnl_mean, stddev_samp(daily_pnl) AS pnl_std,
  min(daily_pnl) AS pnl_min, quantile_cont(daily_pnl, 0.25) AS pnl_q25, quantile_cont(daily_pnl, 0.5) AS pnl_q50,
  quantile_cont(daily_pnl, 0.75) AS pnl_q75, max(daily_pnl) AS pnl_max
FROM daily GROUP BY symbol"""
WIN_RATE_SQL = _P + "\nSELECT symbol, avg(CASE WHEN daily_pnl > 0 THEN 1e0 ELSE 0e0 END) AS win_rate FROM daily GROUP BY symbol"
_SESSIONS = """,
sessions AS (
  SELECT symbol, date, max(CASE WHEN first_signal IS NOT NULL THEN 1 ELSE 0 END) AS has_entry,
    coalesce(sum(trade_ext), 0e0) AS turnover, coalesce(sum(strategy_ret_ext), 0e0) AS pnl
  FROM strategy GROUP BY symbol, date
)"""
ENTRY_RATE_SQL = _P + _SESSIONS + "\nSELECT symbol, avg(has_entry * 1e0) AS days_with_entry_rate FROM sessions GROUP BY symbol"
AVG_POSITION_SIZE_SQL = _P + "\nSELECT symbol, avg(pos_size) AS avg_pos_size FROM strategy GROUP BY symbol"
TOTAL_NET_RETURN_SQL = _P + (
    "\nSELECT symbol, coalesce(sum(strategy_ret_ext), 0e0) AS net_strategy_return FROM strategy GROUP BY symbol"
)
AVG_DAILY_TURNOVER_SQL = _P + _SESSIONS + "\nSELECT symbol, avg(turnover) AS avg_trades_per_day FROM sessions GROUP BY symbol"
SPLIT_PNL_SUMMARY_SQL = _P + """,
labels AS (
  SELECT s.symbol, l.split FROM (SELECT DISTINCT symbol FROM clean) s CROSS JOIN (VALUES ('train'), ('test')) l(split)
),
agg AS (
  SELECT symbol, split, avg(daily_pnl) AS mean_daily_pnl, avg(CASE WHEN daily_pnl > 0 THEN 1e0 ELSE 0e0 END) AS win_rate,
    min(daily_pnl) AS worst_day, max(daily_pnl) AS best_day
  FROM daily_split GROUP BY symbol, split
)
SELECT l.symbol, l.split, a.mean_daily_pnl, a.win_rate, a.worst_day, a.best_day
FROM labels l LEFT JOIN agg a USING (symbol, split)"""

_DIAG_TAIL = """,
sessions AS (
  SELECT symbol, date, max(CASE WHEN first_signal IS NOT NULL THEN 1 ELSE 0 END) AS has_entry,
    coalesce(sum(trade_ext), 0e0) AS turnover
  FROM strategy GROUP BY symbol, date
),
diag AS (
  SELECT s.symbol, avg(s.has_entry * 1e0) AS days_with_entry_rate, avg(s.turnover) AS avg_trades_per_day
  FROM sessions s GROUP BY s.symbol
),
sizes AS (
  SELECT symbol, avg(pos_size) AS avg_pos_size, coalesce(sum(strategy_ret_ext), 0e0) AS net_strategy_return
  FROM strategy GROUP BY symbol
),
dist AS (
  SELECT symbol, count(daily_pnl) AS pnl_count, avg(daily_pnl) AS pnl_mean, stddev_samp(daily_pnl) AS pnl_std,
    min(daily_pnl) AS pnl_min, quantile_cont(daily_pnl, 0.25) AS pnl_q25, quantile_cont(daily_pnl, 0.5) AS pnl_q50,
    quantile_cont(daily_pnl, 0.75) AS pnl_q75, max(daily_pnl) AS pnl_max,
    avg(CASE WHEN daily_pnl > 0 THEN 1e0 ELSE 0e0 END) AS win_rate
  FROM daily GROUP BY symbol
),
splits AS (
  SELECT symbol,
    avg(daily_pnl) FILTER (WHERE split = 'train') AS train_mean_daily_pnl,
    avg(daily_pnl) FILTER (WHERE split = 'test') AS test_mean_daily_pnl,
    avg(CASE WHEN daily_pnl > 0 THEN 1e0 ELSE 0e0 END) FILTER (WHERE split = 'train') AS train_win_rate,
    avg(CASE WHEN daily_pnl > 0 THEN 1e0 ELSE 0e0 END) FILTER (WHERE split = 'test') AS test_win_rate,
    min(daily_pnl) FILTER (WHERE split = 'train') AS train_worst_day,
    max(daily_pnl) FILTER (WHERE split = 'train') AS train_best_day,
    min(daily_pnl) FILTER (WHERE split = 'test') AS test_worst_day,
    max(daily_pnl) FILTER (WHERE split = 'test') AS test_best_day
  FROM daily_split GROUP BY symbol
)"""

BACKTEST_DIAGNOSTICS_SQL = _P + _DIAG_TAIL + """
SELECT s.symbol, d.days_with_entry_rate, z.avg_pos_size, coalesce(z.net_strategy_return, 0e0) AS net_strategy_return,
  d.avg_trades_per_day, coalesce(t.pnl_count, 0) AS pnl_count, t.pnl_mean, t.pnl_std, t.pnl_min, t.pnl_q25,
  t.pnl_q50, t.pnl_q75, t.pnl_max, t.win_rate, p.train_mean_daily_pnl, p.test_mean_daily_pnl, p.train_win_rate,
  p.test_win_rate, p.train_worst_day, p.train_best_day, p.test_worst_day, p.test_best_day
FROM (SELECT DISTINCT symbol FROM clean) s
LEFT JOIN diag d USING (symbol) LEFT JOIN sizes z USING (symbol) LEFT JOIN dist t USING (symbol)
LEFT JOIN splits p USING (symbol)"""


def _config_metrics_sql(k_base: float, noise_window: int, train_ratio: float, cost_bps: float) -> str:
    body = _pipeline(k_base=k_base, noise_window=noise_window, train_ratio=train_ratio, cost_bps=cost_bps)
    return body + _DIAG_TAIL + f"""
SELECT s.symbol, {k_base}e0 AS k_base, CAST({noise_window} AS INTEGER) AS noise_window,
  {train_ratio}e0 AS train_ratio, {cost_bps}e0 AS cost_bps,
  d.days_with_entry_rate, z.avg_pos_size, coalesce(z.net_strategy_return, 0e0) AS net_strategy_return,
  d.avg_trades_per_day, t.pnl_mean AS overall_mean_daily_pnl, t.pnl_std AS overall_std_daily_pnl,
  t.pnl_min AS overall_min_daily_pnl, t.pnl_max AS overall_max_daily_pnl, t.win_rate AS overall_win_rate,
  p.train_mean_daily_pnl, p.test_mean_daily_pnl, p.train_win_rate, p.test_win_rate,
  p.train_worst_day, p.train_best_day, p.test_worst_day, p.test_best_day
FROM (SELECT DISTINCT symbol FROM clean) s
LEFT JOIN diag d USING (symbol) LEFT JOIN sizes z USING (symbol) LEFT JOIN dist t USING (symbol)
LEFT JOIN splits p USING (symbol)"""


CONFIG_METRICS_SQL = _config_metrics_sql(2.0, 15, 0.7, 1.0)

# The 36-point grid as a union of one-configuration queries.
PARAMETER_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_config_metrics_sql(k, nw, tr, c)})"
    for k in (1.8, 2.0, 2.2) for nw in (10, 15, 20) for tr in (0.6, 0.7) for c in (0.5, 1.0)
)

LAGGED_EXECUTION_PNL_SQL = _pipeline(gross_rule=_LAGGED_GROSS) + "\nSELECT symbol, date, daily_pnl FROM daily"
STAY_FLAT_PNL_SQL = _pipeline(flat_rule="time >= '16:00:00'") + "\nSELECT symbol, date, daily_pnl FROM daily"
EXCHANGE_TIME_PNL_SQL = _pipeline(tz="America/New_York") + "\nSELECT symbol, date, daily_pnl FROM daily"

_SCANNED = ",\nscanned AS (SELECT * FROM clean WHERE timestamp BETWEEN TIMESTAMPTZ '2025-04-01 00:00:00+00'" \
           " AND TIMESTAMPTZ '2026-04-02 00:00:00+00')"
BACKTEST_REPORT_SQL = _with(
    ",".join([_CLEAN + _SCANNED, _FEATURES, _REGIME, _STRATEGY]), bars="scanned", cost_bps=1.0
) + """
SELECT symbol, date, split, daily_pnl, product(1e0 + daily_pnl) OVER (PARTITION BY symbol ORDER BY date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity_curve FROM daily_split"""

_P1 = _pipeline(cost_bps=1.0)

PORTFOLIO_BACKTEST_SQL = _P1 + """,
entered AS (SELECT symbol, date, count(first_signal) > 0 AS entry FROM strategy GROUP BY symbol, date),
portfolio AS (
  SELECT date, count(*) AS n_symbols, count(*) FILTER (WHERE entry) AS n_entered, avg(daily_pnl) AS portfolio_pnl
  FROM daily JOIN entered USING (symbol, date) GROUP BY date
),
compounded AS (
  SELECT *, product(1e0 + portfolio_pnl) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS equity_curve FROM portfolio
)
SELECT *, equity_curve / greatest(1e0, max(equity_curve) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING)) - 1 AS drawdown
FROM compounded"""

STRATEGY_COMPARISON_SQL = _P1 + """,
hold AS (
  SELECT symbol, date,
    CASE WHEN count(*) = 1 THEN 0e0 ELSE ln(arg_max(close, timestamp) / arg_min(close, timestamp)) - 0.0001e0 END AS daily_pnl
  FROM features GROUP BY symbol, date
),
compared AS (
  SELECT symbol, date, split, 'adaptive' AS strategy, daily_pnl FROM daily_split
  UNION ALL
  SELECT h.symbol, h.date, d.split, 'session_hold', h.daily_pnl FROM hold h JOIN daily_split d USING (symbol, date)
),
compared_rows AS (
  SELECT symbol, strategy, 'overall' AS split, daily_pnl FROM compared
  UNION ALL SELECT symbol, strategy, split, daily_pnl FROM compared
),
compared_stats AS (""" + _STATS.format(keys="symbol, strategy, split", source="compared_rows") + """
)
SELECT symbol, strategy, split, coalesce(n_days, 0) AS n_days, mean_daily, std_daily, ann_return, ann_vol,
  coalesce(sharpe, 0e0) AS sharpe
FROM (SELECT DISTINCT symbol FROM features)
CROSS JOIN (VALUES ('adaptive'), ('session_hold')) s(strategy)
CROSS JOIN (VALUES ('overall'), ('train'), ('test')) l(split)
LEFT JOIN compared_stats USING (symbol, strategy, split)"""

_NOISE_OF = """
  SELECT symbol, minute, date, {n} AS noise_window,
    CASE WHEN count(move) OVER w = {n} THEN avg(move) OVER w END AS noise
  FROM slots WINDOW w AS (PARTITION BY symbol, minute ORDER BY date ROWS BETWEEN {n} - 1 PRECEDING AND CURRENT ROW)"""

WALK_FORWARD_BACKTEST_SQL = _P1 + """,
noises AS (""" + " UNION ALL".join(_NOISE_OF.format(n=n) for n in (10, 15, 20)) + """
),
tried AS (
  SELECT f.*, k.k_base::DOUBLE AS k_base, n.noise_window,
    k.k_base::DOUBLE * exp(0.15e0 * r.vol_zscore) * n.noise AS width
  FROM features f JOIN regime r USING (symbol, date) JOIN noises n USING (symbol, date, minute)
  CROSS JOIN (VALUES (1.8), (2.0), (2.2)) k(k_base)
  WHERE n.noise IS NOT NULL AND r.vol_zscore IS NOT NULL
),
signals AS (
  SELECT *, CASE WHEN time BETWEEN '10:00:00' AND '15:30:00' THEN
    CASE WHEN close > open_price * (1 + width) THEN 1e0 WHEN close < open_price * (1 - width) THEN -1e0 END END AS signal
  FROM tried
),
units AS (
  SELECT *, CASE WHEN time = '16:00:00' THEN 0e0 ELSE coalesce(first_value(signal IGNORE NULLS) OVER w, 0e0) END AS unit
  FROM signals
  WINDOW w AS (PARTITION BY symbol, date, k_base, noise_window ORDER BY timestamp ROWS UNBOUNDED PRECEDING)
),
unit_bars AS (
  SELECT *, unit * ret - abs(unit - lag(unit, 1, 0e0) OVER (PARTITION BY symbol, date, k_base, noise_window
    ORDER BY timestamp)) * 0.0001e0 AS net FROM units
),
unit_days AS (
  SELECT symbol, date, k_base, noise_window, coalesce(sum(net), 0e0) AS unit_pnl FROM unit_bars
  GROUP BY symbol, date, k_base, noise_window
),
months AS (
  SELECT m.symbol, m.month, median(r.prev_rv) AS month_target
  FROM (SELECT DISTINCT symbol, date_trunc('month', date)::DATE AS month FROM regime) m
  JOIN regime r ON r.symbol = m.symbol AND r.date < m.month GROUP BY m.symbol, m.month
),
month_days AS (
  SELECT m.symbol, m.month, u.date, u.k_base, u.noise_window, coalesce(u.unit_pnl
    * least(month_target / (r.prev_rv + 1e-8), CASE WHEN month_target / r.prev_rv IS NOT NULL THEN 2e0 END)
    * CASE WHEN r.prev_rv > 2 * month_target THEN 0.5e0 ELSE 1e0 END, 0e0) AS daily_pnl
  FROM months m JOIN unit_days u ON u.symbol = m.symbol AND u.date < m.month + INTERVAL 1 MONTH
  JOIN regime r ON r.symbol = u.symbol AND r.date = u.date
),
month_means AS (
  SELECT symbol, month, k_base, noise_window, avg(daily_pnl) AS mean_pnl FROM month_days WHERE date < month GROUP BY ALL
),
ties AS (
  SELECT * FROM month_means
  QUALIFY mean_pnl >= max(mean_pnl) OVER (PARTITION BY symbol, month) - 1e-12
),
picks AS (
  SELECT * FROM ties QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY k_base, noise_window) = 1
),
walked AS (
  SELECT d.* FROM month_days d JOIN picks USING (symbol, month, k_base, noise_window) WHERE d.date >= d.month
)
SELECT symbol, date, k_base, noise_window, daily_pnl,
  product(1e0 + daily_pnl) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS equity_curve
FROM walked"""

TRADE_JOURNAL_SQL = _P1 + """,
flagged AS (SELECT *, coalesce(position_ext <> 0, false) AS in_trade FROM strategy),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY timestamp) AS bar,
    row_number() OVER (PARTITION BY symbol, date, in_trade ORDER BY timestamp) AS bar_of_kind FROM flagged
),
way AS (
  SELECT *, bar - bar_of_kind AS island, sum(position_ext * ret) OVER (
    PARTITION BY symbol, date, bar - bar_of_kind ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS so_far
  FROM ordered WHERE in_trade
),
runs AS (
  SELECT symbol, date, min(timestamp) AS entry_at, max(timestamp) AS last_at, max(bar) AS last_bar, count(*) AS n_bars,
    arg_min(close, timestamp) AS entry_price, arg_max(close, timestamp) AS last_price,
    arg_min(position_ext, timestamp) AS position, any_value(vol_zscore) AS vol_zscore,
    coalesce(sum(strategy_ret_ext), 0e0) AS pnl,
    greatest(max(so_far), 0e0) AS best_pnl, least(min(so_far), 0e0) AS worst_pnl
  FROM way GROUP BY symbol, date, island
)
SELECT r.symbol, row_number() OVER (PARTITION BY r.symbol ORDER BY entry_at) AS trade_no, r.date,
  CASE WHEN position > 0 THEN 'long' ELSE 'short' END AS side, abs(position) AS size, r.vol_zscore, entry_at, entry_price,
  coalesce(o.timestamp, last_at) AS exit_at, CASE WHEN o.bar IS NULL THEN last_price ELSE o.close END AS exit_price,
  CASE WHEN o.bar IS NULL THEN 'session_end' ELSE 'flattened' END AS exit_reason, n_bars,
  pnl + coalesce(o.strategy_ret_ext, 0e0) AS net_pnl, best_pnl, worst_pnl
FROM runs r LEFT JOIN ordered o ON o.symbol = r.symbol AND o.date = r.date AND o.bar = r.last_bar + 1"""

BAR_HISTORY_AUDIT_SQL = _with(_CLEAN) + """,
spoken AS (
  SELECT symbol, timestamp, timestamp::DATE AS date,
    {values}
  FROM minute_bars
),
versions AS (SELECT *, count(*) AS copies FROM spoken GROUP BY ALL),
stamps AS (
  SELECT symbol, date, timestamp, sum(copies) AS n, count(*) AS n_versions FROM versions GROUP BY symbol, date, timestamp
),
minutes AS (
  SELECT DISTINCT symbol, timestamp::DATE AS date,
    60 * hour(timezone('America/New_York', timestamp)) + minute(timezone('America/New_York', timestamp)) AS minute
  FROM clean
),
edges AS (
  SELECT symbol, date, minute, true AS bar FROM minutes WHERE minute BETWEEN 570 AND 959
  UNION ALL SELECT DISTINCT symbol, date, edge, false FROM stamps CROSS JOIN (VALUES (569), (960)) e(edge)
),
gaps AS (
  SELECT symbol, date, bar, minute - lag(minute) OVER (PARTITION BY symbol, date ORDER BY minute) - 1 AS gap FROM edges
),
covered AS (
  SELECT symbol, date, count(*) FILTER (WHERE bar) AS regular_minutes, max(gap) AS longest_gap FROM gaps GROUP BY symbol, date
),
moves AS (
  SELECT symbol, timestamp::DATE AS date, open,
    abs(ln(close / lag(close) OVER (PARTITION BY symbol, timestamp::DATE ORDER BY timestamp))) AS move
  FROM clean
),
bars AS (
  SELECT symbol, date, count(*) AS n_bars, count(*) FILTER (WHERE open IS NULL) AS n_missing_open, max(move) AS largest_move
  FROM moves GROUP BY symbol, date
)
SELECT symbol, date, sum(n)::BIGINT AS n_rows, (sum(n) - sum(n_versions))::BIGINT AS n_repeats,
  count(*) FILTER (WHERE n_versions > 1) AS n_conflicts, coalesce(any_value(n_bars), 0) AS n_bars,
  count(*) - coalesce(any_value(n_bars), 0) AS n_unusable, coalesce(any_value(n_missing_open), 0) AS n_missing_open,
  any_value(regular_minutes) AS regular_minutes, any_value(longest_gap) AS longest_gap, any_value(largest_move) AS largest_move
FROM stamps LEFT JOIN bars USING (symbol, date) JOIN covered USING (symbol, date)
GROUP BY symbol, date""".format(
    values=",\n    ".join(
        f"CASE WHEN {c}::VARCHAR ILIKE '%nan%' THEN NULL ELSE {c} END AS {c}"
        for c in ("open", "high", "low", "close", "volume", "trade_count", "vwap")
    )
)
