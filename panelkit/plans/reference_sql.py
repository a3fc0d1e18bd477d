"""Reference SQL (DuckDB) for the panel, feature, scoring and backtest jobs, used by the tests.

The two strategy recurrences are written as recursive CTEs that step row by
row, so they check the window formulations of the Spark code rather than
restate them.  Fills over the whole table use plain global windows.
"""

from panelkit.operators.reference_sql import ATTACH_FLOWS_AS_PUBLISHED, ATTACH_FLOWS_ASOF, KEPT_BOOSTED_FORECASTS, TOP_K_PER_DATE
from panelkit.sources.reference_sql import COERCE_PRICES, PICK_PRICE_SOURCE

# Mean price per series and date, and its one-period return (missing prices carried).
PERIOD_RETURNS = f"""
WITH pts AS (SELECT series, price_date AS date, avg(price) AS price FROM ({COERCE_PRICES}) AS t
             WHERE price_date IS NOT NULL GROUP BY series, price_date),
q AS (SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY series ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q FROM pts),
l AS (SELECT *, lag(q) OVER (PARTITION BY series ORDER BY date) AS qp FROM q)
SELECT date, series, price,
       CASE WHEN q IS NULL OR qp IS NULL THEN 0.0 WHEN qp = 0 AND q = 0 THEN 0.0 WHEN qp = 0 THEN NULL
            ELSE q / qp - 1 END AS r_1w
FROM l
"""

# Trailing 4- and 12-row mean returns.
ROLLING_RETURN_MEANS = f"""
SELECT date, series, r_1w,
       avg(r_1w) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS r_4w,
       avg(r_1w) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS r_12w
FROM ({PERIOD_RETURNS}) AS r
"""

# Trailing 4-row sample volatility.
ROLLING_VOLATILITY = f"""
SELECT date, series,
       stddev_samp(r_1w) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS vol_4w
FROM ({PERIOD_RETURNS}) AS r
"""

# Next row's return, the future flag and the prediction date.
FORWARD_TARGET = f"""
WITH t AS (SELECT date, series, lead(r_1w) OVER (PARTITION BY series ORDER BY date) AS target FROM ({PERIOD_RETURNS}) AS r)
SELECT date, series, target, target IS NULL AS is_future_prediction, date + 7 AS prediction_date FROM t
"""

# The weekly panel: price, return and the as-of flow.
BUILD_WEEKLY_PANEL = f"""
SELECT r.date, r.series, r.price, f.flow, r.r_1w
FROM ({PERIOD_RETURNS}) AS r LEFT JOIN ({ATTACH_FLOWS_ASOF}) AS f ON f.series = r.series AND f.date = r.date
"""

# Flow z-score against the trailing 12 rows.
FLOW_ZSCORE = f"""
SELECT date, series, flow,
       (flow - avg(flow) OVER w) / (stddev_samp(flow) OVER w + 0.000001) AS flow_z
FROM ({BUILD_WEEKLY_PANEL}) AS p
WINDOW w AS (PARTITION BY series ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

_RAW_FEATURES = """
SELECT date, series, flow, price, r_1w,
       avg(r_1w) OVER w4 AS r_4w, avg(r_1w) OVER w12 AS r_12w, stddev_samp(r_1w) OVER w4 AS vol_4w,
       (flow - avg(flow) OVER w12) / (stddev_samp(flow) OVER w12 + 0.000001) AS flow_z,
       lead(r_1w) OVER w AS target
FROM ({panel}) AS p
WINDOW w AS (PARTITION BY series ORDER BY date),
       w4 AS (PARTITION BY series ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY series ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

_FILLED = ["flow", "price", "r_1w", "r_4w", "r_12w", "vol_4w", "flow_z", "target"]


def _features_sql(panel_sql: str, scope: str) -> str:
    part = "PARTITION BY series " if scope == "series" else ""
    fills = ",\n       ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER fwd, first_value({c} IGNORE NULLS) OVER bwd) AS {c}"
        for c in _FILLED
    )
    return f"""
WITH raw AS ({_RAW_FEATURES.format(panel=panel_sql)})
SELECT date, series, {fills},
       target IS NULL AS is_future_prediction, date + 7 AS prediction_date
FROM raw
WINDOW fwd AS ({part}ORDER BY series, date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bwd AS ({part}ORDER BY series, date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


# The feature table, gaps filled over the whole table in (series, date) order.
BUILD_FEATURES = _features_sql(BUILD_WEEKLY_PANEL, "global")

# The feature table, gaps filled within each series only.
FILL_FEATURES_BY_SERIES = _features_sql(BUILD_WEEKLY_PANEL, "series")

# Vendor wide panel unpivoted to (date, series, metric, value), NULLs kept.
MELT_WIDE_PANEL = r"""
WITH v AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM vendor_panel),
cols AS (SELECT column_name AS col FROM duckdb_columns()
         WHERE table_name = 'vendor_panel' AND regexp_matches(column_name, '^(price|flow_pressure|return_1w)_.+$')),
u AS (UNPIVOT v ON COLUMNS('^(price|flow_pressure|return_1w)_.+$') INTO NAME col VALUE value),
every_cell AS (SELECT v.rid, v.obs_date, cols.col FROM v CROSS JOIN cols)
SELECT e.obs_date AS date,
       regexp_extract(e.col, '^(price|flow_pressure|return_1w)_(.+)$', 2) AS series,
       CASE regexp_extract(e.col, '^(price|flow_pressure|return_1w)_(.+)$', 1)
            WHEN 'price' THEN 'price' WHEN 'flow_pressure' THEN 'flow' ELSE 'r_1w' END AS metric,
       CAST(u.value AS DOUBLE) AS value
FROM every_cell e LEFT JOIN u ON u.rid = e.rid AND u.col = e.col
"""

# Metric rows pivoted back to one averaged row per date and series.
PIVOT_PANEL_METRICS = f"""
WITH g AS (SELECT date, series, avg(value) FILTER (WHERE metric = 'price') AS price,
                  avg(value) FILTER (WHERE metric = 'flow') AS flow,
                  avg(value) FILTER (WHERE metric = 'r_1w') AS r_1w
           FROM ({MELT_WIDE_PANEL}) AS m GROUP BY date, series)
SELECT date, series, price, flow, r_1w FROM g WHERE price IS NOT NULL OR flow IS NOT NULL OR r_1w IS NOT NULL
"""

# The feature table from the vendor's wide panel.
BUILD_FEATURES_FROM_WIDE = _features_sql(PIVOT_PANEL_METRICS, "global")

# Feature rows and future rows per series plus a total row.
PANEL_COUNTS = f"""
SELECT series, count(*) AS rows, count(*) FILTER (WHERE is_future_prediction) AS future_rows
FROM ({BUILD_FEATURES}) AS f GROUP BY ROLLUP (series)
"""

# First five feature rows in (series, date) order.
FEATURE_PREVIEW = f"""
SELECT * FROM ({BUILD_FEATURES}) AS f ORDER BY series, date LIMIT 5
"""

# Pooled training matrix.
ASSEMBLE_TRAINING_SET = f"""
SELECT date, series, [r_1w, r_4w, r_12w, flow_z, vol_4w] AS features, target AS label
FROM ({BUILD_FEATURES}) AS f
WHERE r_1w IS NOT NULL AND r_4w IS NOT NULL AND r_12w IS NOT NULL AND flow_z IS NOT NULL
  AND vol_4w IS NOT NULL AND target IS NOT NULL
"""

# The latest fifth of training dates held out.
VALIDATION_SPLIT_BY_TIME = f"""
WITH t AS ({ASSEMBLE_TRAINING_SET}),
d AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS k, count(*) OVER () AS m FROM (SELECT DISTINCT date FROM t))
SELECT t.series, t.date, d.k <= CAST(ceil(0.2 * d.m) AS BIGINT) AS is_validation FROM t JOIN d USING (date)
"""

# Feature rows scored with the report's linear forecaster.
SCORE_LINEAR_MODEL = f"""
SELECT date, series, target,
       0.001 + 0.1 * r_1w + 0.2 * r_4w + 0.3 * r_12w + 0.0001 * flow_z + (-0.05) * vol_4w AS predicted_return
FROM ({BUILD_FEATURES}) AS f
WHERE r_1w IS NOT NULL AND r_4w IS NOT NULL AND r_12w IS NOT NULL AND flow_z IS NOT NULL AND vol_4w IS NOT NULL
"""

# Pooled prediction-target correlation (NULL when undefined).
PREDICTION_CORRELATION = f"""
WITH s AS (SELECT * FROM ({SCORE_LINEAR_MODEL}) AS x WHERE target IS NOT NULL AND predicted_return IS NOT NULL)
SELECT count(*) AS rows,
       CASE WHEN count(*) >= 2 AND min(target) < max(target) AND min(predicted_return) < max(predicted_return)
            THEN covar_pop(target, predicted_return) / (stddev_pop(target) * stddev_pop(predicted_return)) END
         AS correlation
FROM s
"""

# Last ten scored rows in (series, date) order.
LATEST_PREDICTIONS = f"""
SELECT date, series, predicted_return FROM (
  SELECT * FROM ({SCORE_LINEAR_MODEL}) AS s ORDER BY series DESC, date DESC LIMIT 10) AS t
ORDER BY series, date
"""

# Each series' ten latest scored rows.
LATEST_PREDICTIONS_PER_SERIES = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY date DESC) AS rank FROM ({SCORE_LINEAR_MODEL}) AS s)
SELECT series, CAST(rank AS INTEGER) AS rank, date, predicted_return FROM r WHERE rank <= 10
"""

# Forecasts for the coming period from future feature rows.
NEXT_WEEK_PREDICTIONS = f"""
SELECT series, date, prediction_date,
       0.001 + 0.1 * r_1w + 0.2 * r_4w + 0.3 * r_12w + 0.0001 * flow_z + (-0.05) * vol_4w AS predicted_return
FROM ({BUILD_FEATURES}) AS f
WHERE is_future_prediction AND r_1w IS NOT NULL AND r_4w IS NOT NULL AND r_12w IS NOT NULL
  AND flow_z IS NOT NULL AND vol_4w IS NOT NULL
"""

# ---- strategy on stored forecasts ---------------------------------------------------

_SIGNALS = f"""
SELECT k.series, k.forecast_date AS date, k.predicted_return AS x, r.r_1w
FROM ({KEPT_BOOSTED_FORECASTS}) AS k JOIN ({PERIOD_RETURNS}) AS r ON r.series = k.series AND r.date = k.forecast_date
"""

_MOMENTUM_SIGNALS = f"""
SELECT series, date, r_4w AS x, r_1w FROM ({ROLLING_RETURN_MEANS}) AS m WHERE r_4w IS NOT NULL
"""


def _strategy_sql(signals_sql: str, band: str, cost: str = "0.001", span: int = 8, scale: float = 0.5) -> str:
    """Row-by-row strategy: EMA and hysteresis as recursive CTEs."""
    sigma = (
        "stddev_pop(s) OVER (PARTITION BY series)" if band == "whole"
        else "stddev_pop(s) OVER (PARTITION BY series ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    return f"""
WITH RECURSIVE sig AS (
  SELECT series, date, x, r_1w, row_number() OVER (PARTITION BY series ORDER BY date) AS rn FROM ({signals_sql}) AS g),
ema(series, rn, s) AS (
  SELECT series, rn, x FROM sig WHERE rn = 1
  UNION ALL
  SELECT sig.series, sig.rn, (1 - 2.0 / {span + 1}) * ema.s + (2.0 / {span + 1}) * sig.x
  FROM ema JOIN sig ON sig.series = ema.series AND sig.rn = ema.rn + 1),
smoothed AS (
  SELECT sig.series, sig.date, sig.rn, sig.x, sig.r_1w, ema.s FROM sig JOIN ema USING (series, rn)),
banded AS (
  SELECT *, {sigma} AS sigma FROM smoothed),
bounds AS (
  SELECT *, {scale} * CASE WHEN sigma IS NULL OR isnan(sigma) OR isinf(sigma) OR sigma = 0 THEN 0.000001 ELSE sigma END AS up
  FROM banded),
hyst(series, rn, st) AS (
  SELECT series, rn, CASE WHEN s > up THEN 1 WHEN s < -up THEN -1 ELSE 0 END FROM bounds WHERE rn = 1
  UNION ALL
  SELECT b.series, b.rn,
         CASE WHEN h.st = 0 AND b.s > b.up THEN 1 WHEN h.st = 0 AND b.s < -b.up THEN -1
              WHEN h.st = 1 AND b.s < -b.up THEN 0 WHEN h.st = -1 AND b.s > b.up THEN 0 ELSE h.st END
  FROM hyst h JOIN bounds b ON b.series = h.series AND b.rn = h.rn + 1),
pos AS (
  SELECT b.*, h.st AS state,
         CAST(coalesce(lag(h.st) OVER (PARTITION BY b.series ORDER BY b.rn), 0) AS INTEGER) AS position
  FROM bounds b JOIN hyst h USING (series, rn)),
net AS (
  SELECT *, CAST(coalesce(abs(position - lag(position) OVER (PARTITION BY series ORDER BY rn)), 0) AS DOUBLE) AS turnover
  FROM pos),
ret AS (SELECT *, position * r_1w - {cost} * turnover AS strategy_return FROM net),
detail AS (
  SELECT date, series, x AS predicted_return, s AS signal_smooth, sigma, up AS upper, -up AS lower, state, position,
         turnover, r_1w, strategy_return,
         CASE WHEN strategy_return IS NULL THEN 1.0 ELSE product(1 + strategy_return) OVER c END AS equity,
         CASE WHEN r_1w IS NULL THEN 1.0 ELSE product(1 + r_1w) OVER c END AS buy_hold
  FROM ret WINDOW c AS (PARTITION BY series ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
full_detail AS (
  SELECT *, max(equity) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS high_watermark
  FROM detail)
"""


_FORECAST = _strategy_sql(_SIGNALS, "whole")
_DETAIL_COLUMNS = ("date, series, predicted_return, signal_smooth, position, turnover, strategy_return, equity, "
                   "high_watermark, buy_hold")

# Backtest of the boosted model's stored forecasts.
BACKTEST_FORECASTS = _FORECAST + f"SELECT {_DETAIL_COLUMNS} FROM full_detail"

# Span-8 smoothing of the kept forecasts.
EMA_SIGNAL = _FORECAST + "SELECT date, series, predicted_return, signal_smooth FROM full_detail"

# Per-series band from the whole smoothed signal.
SIGNAL_BAND = _FORECAST + "SELECT DISTINCT series, sigma, upper, lower FROM full_detail"

# Hysteresis states and positions.
HYSTERESIS_POSITIONS = _FORECAST + "SELECT date, series, signal_smooth, state, position FROM full_detail"

# Turnover and net return.
TURNOVER_AND_NET_RETURN = _FORECAST + "SELECT date, series, position, r_1w, turnover, strategy_return FROM full_detail"

# Equity, buy-and-hold and high-watermark curves.
COMPOUND_EQUITY = _FORECAST + "SELECT date, series, equity, buy_hold, high_watermark FROM full_detail"

_PORTFOLIO = """
portfolio AS (SELECT date, avg(equity) AS equity_avg FROM full_detail GROUP BY date),
curve AS (SELECT date, equity_avg, max(equity_avg) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS high_watermark FROM portfolio)
"""

# Equal-weight portfolio and its running maximum.
EQUAL_WEIGHT_PORTFOLIO = _FORECAST + "," + _PORTFOLIO + "SELECT date, equity_avg, high_watermark FROM curve"

# The portfolio on its last date.
FINAL_PORTFOLIO_VALUE = (_FORECAST + "," + _PORTFOLIO
                         + "SELECT date AS last_date, equity_avg, high_watermark FROM curve ORDER BY date DESC LIMIT 1")

# Ending equity and buy-and-hold per series.
FINAL_EQUITY = _FORECAST + """
SELECT series, date AS last_date, equity AS final_equity, buy_hold AS final_buy_hold
FROM full_detail QUALIFY row_number() OVER (PARTITION BY series ORDER BY date DESC) = 1
"""

# Worst drawdown per series and its earliest date.
DRAWDOWN_REPORT = _FORECAST + """
SELECT series, equity / high_watermark - 1 AS max_drawdown, date AS trough_date
FROM full_detail QUALIFY row_number() OVER (PARTITION BY series ORDER BY equity / high_watermark - 1, date) = 1
"""

# One summary line per series.
PERFORMANCE_SUMMARY = _FORECAST + """
SELECT series, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       arg_max(equity, date) AS final_equity, arg_max(buy_hold, date) AS final_buy_hold,
       sum(turnover) AS total_turnover, count(*) FILTER (WHERE position = 1) AS long_rows,
       count(*) FILTER (WHERE position = -1) AS short_rows
FROM full_detail GROUP BY series
"""

# Every position change with its cost.
TRADE_LIST = _FORECAST + """
SELECT series, date, CAST(coalesce(lag(position) OVER (PARTITION BY series ORDER BY date), 0) AS INTEGER) AS from_position,
       position AS to_position, 0.001 * turnover AS cost
FROM full_detail QUALIFY turnover > 0
"""

# Backtest with the expanding (leak-free) band.
LEAK_FREE_BACKTEST = _strategy_sql(_SIGNALS, "expanding") + f"SELECT {_DETAIL_COLUMNS} FROM full_detail"

# Final equity and turnover per series at three costs.
COST_SENSITIVITY = " UNION ALL ".join(
    f"""SELECT * FROM ({_strategy_sql(_SIGNALS, 'whole', cost)}
        SELECT series, CAST({cost} AS DOUBLE) AS cost, arg_max(equity, date) AS final_equity,
               sum(turnover) AS total_turnover FROM full_detail GROUP BY series) AS c{i}"""
    for i, cost in enumerate(["0.0", "0.001", "0.002"])
)

# Model-free momentum backtest per series.
MOMENTUM_BACKTEST = _strategy_sql(_MOMENTUM_SIGNALS, "whole") + """
SELECT series, count(*) AS rows, arg_max(equity, date) AS final_equity, arg_max(buy_hold, date) AS final_buy_hold,
       sum(turnover) AS total_turnover
FROM full_detail GROUP BY series
"""

# Accuracy of each model's kept forecasts against realized targets.
FORECAST_ACCURACY_BY_MODEL = f"""
WITH kept AS (
  SELECT series, forecast_date, model, predicted_return FROM (
    SELECT *, row_number() OVER (PARTITION BY series, forecast_date, model ORDER BY made_at DESC, forecast_id DESC) AS rn
    FROM forecasts) AS r
  WHERE rn = 1 AND predicted_return IS NOT NULL AND NOT isnan(predicted_return)),
pairs AS (SELECT k.model, k.predicted_return AS p, t.target AS y FROM kept k
          JOIN ({FORWARD_TARGET}) AS t ON t.series = k.series AND t.date = k.forecast_date WHERE t.target IS NOT NULL)
SELECT model, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND min(p) < max(p) AND min(y) < max(y)
            THEN covar_pop(p, y) / (stddev_pop(p) * stddev_pop(y)) END AS correlation,
       sqrt(avg((p - y) * (p - y))) AS rmse,
       avg(CASE WHEN sign(p) = sign(y) THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM pairs GROUP BY model
"""

# Worst fall of the portfolio below its running high, with the high's date.
PORTFOLIO_DRAWDOWN = _FORECAST + "," + _PORTFOLIO + """,
dd AS (SELECT date, equity_avg / high_watermark - 1 AS d, high_watermark FROM curve),
trough AS (SELECT * FROM dd ORDER BY d, date LIMIT 1)
SELECT trough.d AS max_drawdown,
       (SELECT max(c.date) FROM curve c WHERE c.date <= trough.date AND c.equity_avg >= c.high_watermark) AS peak_date,
       trough.date AS trough_date
FROM trough
"""

# ---- research -----------------------------------------------------------------------

_PUBLISHED_PANEL = f"""
SELECT r.date, r.series, f.flow, r.price, r.r_1w
FROM ({PERIOD_RETURNS}) AS r LEFT JOIN ({ATTACH_FLOWS_AS_PUBLISHED}) AS f ON f.series = r.series AND f.date = r.date
"""

# Mean over dates of the rank correlation of each feature with the next return.
FEATURE_PREDICTIVE_POWER = f"""
WITH raw AS MATERIALIZED ({_RAW_FEATURES.format(panel=_PUBLISHED_PANEL)}),
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, date, round({c}, 5) AS x, round(target, 5) AS y FROM raw WHERE {c} IS NOT NULL AND target IS NOT NULL"
    for c in ["r_1w", "r_4w", "r_12w", "flow_z", "vol_4w"]) + """),
ranked AS (
  SELECT feature, date,
         rank() OVER (PARTITION BY feature, date ORDER BY x) + (count(*) OVER (PARTITION BY feature, date, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY feature, date ORDER BY y) + (count(*) OVER (PARTITION BY feature, date, y) - 1) / 2.0 AS ry
  FROM long),
ics AS (SELECT feature, date, corr(rx, ry) AS ic FROM ranked GROUP BY feature, date
        HAVING count(*) >= 3 AND min(rx) < max(rx) AND min(ry) < max(ry)),
stats AS (SELECT feature, count(*) AS dates, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic FROM ics GROUP BY feature)
SELECT f.feature, coalesce(dates, 0) AS dates, mean_ic, std_ic,
       CASE WHEN std_ic >= 1e-9 THEN mean_ic / std_ic * sqrt(dates) END AS t_stat
FROM (SELECT unnest(['r_1w', 'r_4w', 'r_12w', 'flow_z', 'vol_4w']) AS feature) f LEFT JOIN stats USING (feature)
"""

# Weekly rotation into the three highest forecasts, against holding every forecast series.
ROTATION_BACKTEST = f"""
WITH prices AS MATERIALIZED (SELECT series, date, price FROM ({PERIOD_RETURNS}) AS r WHERE price > 0),
offered AS MATERIALIZED (SELECT series, forecast_date AS date FROM ({KEPT_BOOSTED_FORECASTS}) AS k),
periods AS (SELECT date, lead(date) OVER (ORDER BY date) AS held_until, lag(date) OVER (ORDER BY date) AS before
            FROM (SELECT DISTINCT date FROM offered)),
held AS (SELECT o.series, p.date, p.held_until FROM offered o JOIN periods p USING (date) WHERE held_until IS NOT NULL),
starts AS (SELECT held.*, prices.price AS p0 FROM held ASOF LEFT JOIN prices ON held.series = prices.series AND held.date >= prices.date),
ends AS (SELECT starts.*, prices.price AS p1 FROM starts ASOF LEFT JOIN prices
         ON starts.series = prices.series AND starts.held_until >= prices.date),
returns AS (SELECT series, date, coalesce(p1 / p0 - 1, 0) AS ret FROM ends),
picks AS MATERIALIZED (SELECT forecast_date AS date, series, 1.0 / count(*) OVER (PARTITION BY forecast_date) AS w
                       FROM ({TOP_K_PER_DATE}) AS t),
both_dates AS (SELECT p.date, k.series, k.w AS now, 0 AS earlier FROM periods p JOIN picks k ON k.date = p.date
               UNION ALL SELECT p.date, k.series, 0, k.w FROM periods p JOIN picks k ON k.date = p.before),
turnovers AS (SELECT date, sum(change) AS turnover
              FROM (SELECT date, series, abs(sum(now) - sum(earlier)) AS change FROM both_dates GROUP BY date, series) GROUP BY date),
gross AS (SELECT date, avg(ret) AS gross_return FROM returns JOIN picks USING (series, date) GROUP BY date),
everyone AS (SELECT date, avg(ret) AS r FROM returns GROUP BY date),
net AS (SELECT date AS forecast_date, held_until, gross_return, turnover, gross_return - 0.002 * turnover AS net_return, r
        FROM periods JOIN gross USING (date) JOIN turnovers USING (date) JOIN everyone USING (date))
SELECT forecast_date, held_until, gross_return, turnover, net_return,
       product(1 + net_return) OVER (ORDER BY forecast_date) AS equity, product(1 + r) OVER (ORDER BY forecast_date) AS benchmark
FROM net
"""

# Growth of nine settings of the trading rule before and within the latest fifth of dates.
TUNE_STRATEGY = "WITH rows AS (" + " UNION ALL ".join(
    f"SELECT {span} AS span, CAST({scale} AS DOUBLE) AS scale, * FROM ("
    + _strategy_sql(_SIGNALS, "expanding", span=span, scale=scale) + "SELECT series, date, strategy_return FROM full_detail)"
    for span in (4, 8, 16) for scale in (0.25, 0.5, 1.0)) + """),
dates AS (SELECT date, row_number() OVER (ORDER BY date DESC) <= ceil(count(*) OVER () / 5) AS held
          FROM (SELECT DISTINCT date FROM rows)),
growth AS (SELECT span, scale, series, held, coalesce(product(1 + strategy_return), 1) AS g FROM rows JOIN dates USING (date) GROUP BY ALL),
vals AS (SELECT span, scale, avg(g) FILTER (WHERE NOT held) AS tuning_value, avg(g) FILTER (WHERE held) AS holdout_value
         FROM growth GROUP BY span, scale)
SELECT span, scale, tuning_value, holdout_value,
       row_number() OVER (ORDER BY tuning_value >= (SELECT max(tuning_value) FROM vals) * (1 - 1e-9) DESC, span, scale) = 1 AS chosen
FROM vals
"""

# Features from what was known at each Friday 15:30, recomputed from the whole history for every Friday.
POINT_IN_TIME_FEATURES = rf"""
WITH q AS (SELECT DISTINCT c.series, bar_date, close, as_of, bar_date + CAST((12 - dayofweek(bar_date)) % 7 AS INTEGER) AS week_date
           FROM ({PICK_PRICE_SOURCE}) AS c JOIN quotes USING (symbol) WHERE bar_date >= DATE '2018-01-01'),
d AS (SELECT DISTINCT week_date AS decision_date, week_date + INTERVAL '15 hours 30 minutes' AS t FROM q),
versions AS (SELECT q.*, decision_date,
                    row_number() OVER (PARTITION BY series, decision_date, bar_date ORDER BY as_of DESC, close DESC NULLS LAST) AS rn
             FROM d JOIN q ON q.as_of <= d.t),
bars AS (SELECT series, decision_date, week_date, arg_max(close, bar_date) AS close,
                lower(regexp_replace(series, '^\s+|\s+$', '', 'g')) AS k
         FROM versions WHERE rn = 1 AND close IS NOT NULL GROUP BY series, decision_date, week_date),
flows AS (SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS k, decision_date, flow_date, flow
          FROM d JOIN fund_flows f ON f.published_at <= d.t WHERE flow IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY k, decision_date, flow_date ORDER BY published_at DESC, flow_id DESC) = 1),
attached AS (SELECT bars.*, flows.flow FROM bars ASOF LEFT JOIN flows
             ON bars.k = flows.k AND bars.decision_date = flows.decision_date AND bars.week_date >= flows.flow_date),
l AS (SELECT *, lag(close) OVER w AS prev, row_number() OVER w AS i FROM attached
      WINDOW w AS (PARTITION BY series, decision_date ORDER BY week_date)),
r AS (SELECT *, CASE WHEN i = 1 OR (prev = 0 AND close = 0) THEN 0.0 WHEN prev = 0 THEN NULL ELSE close / prev - 1 END AS r_1w FROM l)
SELECT decision_date, series, close, flow, r_1w, avg(r_1w) OVER w4 AS r_4w, avg(r_1w) OVER w12 AS r_12w,
       stddev_samp(r_1w) OVER w4 AS vol_4w, (flow - avg(flow) OVER w12) / (stddev_samp(flow) OVER w12 + 0.000001) AS flow_z
FROM r
WINDOW w4 AS (PARTITION BY series, decision_date ORDER BY week_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY series, decision_date ORDER BY week_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
QUALIFY week_date = decision_date
"""
