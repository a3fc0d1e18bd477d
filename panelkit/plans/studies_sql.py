"""What the studies and the spliced histories return, as DuckDB SQL over the landed tables."""

from panelkit.operators.reference_sql import ATTACH_FLOWS_AS_PUBLISHED, RESAMPLE_TICKS_DAILY
from panelkit.plans.reference_sql import _PUBLISHED_PANEL, _RAW_FEATURES, BACKTEST_FORECASTS, LEAK_FREE_BACKTEST, PERIOD_RETURNS, TRADE_LIST
from panelkit.sources.reference_sql import DEDUPE_TICKS, NORMALIZE_QUOTES, PICK_PRICE_SOURCE

# Main symbols' prices, and rescaled ones of substitutes where they lack any.
SPLICE_PRICE_HISTORY = f"""
WITH q AS MATERIALIZED (SELECT * FROM ({NORMALIZE_QUOTES}) AS n WHERE price > 0 AND NOT isnan(price)),
main AS (SELECT series, arg_min(symbol, (priority, symbol)) AS symbol FROM q GROUP BY series),
m AS (SELECT q.series, q.date, q.symbol, q.price FROM q JOIN main USING (series, symbol)),
other AS (SELECT q.* FROM q ANTI JOIN main USING (series, symbol)),
both_days AS (SELECT o.series, o.symbol, o.date, m.price / o.price AS ratio FROM other o JOIN m ON m.series = o.series AND m.date = o.date),
gaps AS (SELECT * FROM other ANTI JOIN m USING (series, date)),
scaled AS (SELECT g.*, coalesce(
             (SELECT arg_max(ratio, b.date) FROM both_days b WHERE b.series = g.series AND b.symbol = g.symbol AND b.date < g.date),
             (SELECT arg_min(ratio, b.date) FROM both_days b WHERE b.series = g.series AND b.symbol = g.symbol AND b.date > g.date)) AS factor
           FROM gaps g)
SELECT series, date, symbol, 1.0 AS factor, price FROM m
UNION ALL
SELECT series, date, symbol, factor, price * factor FROM scaled WHERE factor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY priority, symbol) = 1
"""

_FEATURES = ["r_1w", "r_4w", "r_12w", "flow_z", "vol_4w"]

# Largest difference between the two running shares, at every value of either part.
FEATURE_DRIFT_REPORT = f"""
WITH raw AS MATERIALIZED ({_RAW_FEATURES.format(panel=_PUBLISHED_PANEL)}),
v AS MATERIALIZED (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, year(date) AS year, round({c}, 5) AS v FROM raw WHERE {c} IS NOT NULL" for c in _FEATURES) + """),
years AS (SELECT DISTINCT feature, year FROM v),
marked AS (SELECT y.feature, y.year, v.v, v.year = y.year AS own FROM years y JOIN v ON v.feature = y.feature AND v.year <= y.year),
runs AS (SELECT *, count(*) FILTER (WHERE own) OVER w AS a, count(*) FILTER (WHERE NOT own) OVER w AS b,
                count(*) FILTER (WHERE own) OVER g AS n, count(*) FILTER (WHERE NOT own) OVER g AS m
         FROM marked WINDOW w AS (PARTITION BY feature, year ORDER BY v), g AS (PARTITION BY feature, year))
SELECT feature, year, n AS rows, m AS earlier_rows, max(abs(a / n - b / m)) AS drift FROM runs WHERE m > 0 GROUP BY ALL
"""

# Every event joined to the rows around it.
FLOW_EVENT_STUDY = f"""
WITH p AS (SELECT r.series, r.date, CASE WHEN r_1w <> -1 THEN r_1w END AS ret, f.flow, f.flow_date
           FROM ({PERIOD_RETURNS}) AS r JOIN ({ATTACH_FLOWS_AS_PUBLISHED}) AS f USING (series, date)),
z AS (SELECT *, row_number() OVER s AS i, lag(flow_date) OVER s AS before,
             (flow - avg(flow) OVER w) / (stddev_samp(flow) OVER w + 0.000001) AS flow_z,
             ret - avg(ret) OVER (PARTITION BY date + CAST((12 - dayofweek(date)) % 7 AS INTEGER)) AS excess
      FROM p WINDOW s AS (PARTITION BY series ORDER BY date),
                    w AS (PARTITION BY series ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
events AS (SELECT series, i, CASE WHEN flow_z > 0 THEN 'inflow' ELSE 'outflow' END AS direction
           FROM z WHERE abs(flow_z) >= 2 AND flow_date IS DISTINCT FROM before)
SELECT direction, CAST(z.i - e.i AS INTEGER) AS "offset", count(*) AS events, avg(excess) AS mean_excess,
       CASE WHEN count(*) >= 2 AND stddev_samp(excess) >= 1e-9 THEN avg(excess) / stddev_samp(excess) * sqrt(count(*)) END AS t_stat
FROM events e JOIN z ON z.series = e.series AND z.i BETWEEN e.i - 4 AND e.i + 12 WHERE excess IS NOT NULL GROUP BY ALL
"""

# Every shift of every series' positions.
TIMING_SKILL_TEST = f"""
WITH h AS MATERIALIZED (SELECT series, position, coalesce(r_1w, 0) AS r, row_number() OVER (PARTITION BY series ORDER BY date) - 1 AS i,
                  count(*) OVER (PARTITION BY series) AS n
           FROM ({LEAK_FREE_BACKTEST}) AS b JOIN ({PERIOD_RETURNS}) AS r USING (series, date)),
totals AS (SELECT a.series, a.n, (b.i - a.i + a.n) % a.n AS k, sum(a.position * b.r) AS total
           FROM h a JOIN h b USING (series) GROUP BY ALL),
own AS (SELECT series, total AS own FROM totals WHERE k = 0),
p AS (SELECT series, n AS rows, own AS timing_return, count(*) FILTER (WHERE total >= own - 1e-9) / n AS p_value
      FROM totals JOIN own USING (series) GROUP BY series, n, own),
a AS (SELECT p_value, p_value * (SELECT count(*) FROM p) / (SELECT count(*) FROM p q WHERE q.p_value <= d.p_value) AS a
      FROM (SELECT DISTINCT p_value FROM p) d)
SELECT series, rows, timing_return, p_value, (SELECT min(a.a) FROM a WHERE a.p_value >= p.p_value) AS adjusted_p FROM p
"""

# Decision price against the mean price of the next weekday's session.
EXECUTION_SLIPPAGE = f"""
WITH d AS (SELECT series, date, lag(date) OVER (PARTITION BY series ORDER BY date) AS decision_date FROM ({BACKTEST_FORECASTS}) AS b),
t AS (SELECT t.*, decision_date, symbol, CASE WHEN to_position > from_position THEN 1 ELSE -1 END AS side,
             decision_date + CASE isodow(decision_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS fill_date
      FROM ({TRADE_LIST}) AS t JOIN d USING (series, date) JOIN ({PICK_PRICE_SOURCE}) AS s USING (series)),
bars AS MATERIALIZED (SELECT * FROM ({RESAMPLE_TICKS_DAILY}) AS r),
p AS (SELECT symbol, price, CAST(ts + INTERVAL '8 hours 30 minutes' - INTERVAL '1 microsecond' AS DATE) AS day
      FROM ({DEDUPE_TICKS}) AS u WHERE price IS NOT NULL AND NOT isnan(price)),
fills AS (SELECT symbol, day + CASE isodow(day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS fill_date, avg(price) AS fill_price FROM p GROUP BY ALL)
SELECT series, date, decision_date, t.symbol, side, b.value AS decision_price, fill_price,
       side * (fill_price / b.value - 1) AS slippage, cost
FROM t JOIN bars b ON b.symbol = t.symbol AND b.bar_date = t.decision_date JOIN fills f ON f.symbol = t.symbol AND f.fill_date = t.fill_date
WHERE b.value > 0
"""
