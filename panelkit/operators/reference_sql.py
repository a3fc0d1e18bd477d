"""Reference SQL (DuckDB) for resampling, as-of attachment and ranking, used by the tests.

Written independently of the Spark operators: cut-offs as time-of-day
comparisons, as-of matches with DuckDB's ASOF JOIN or explicit candidate
sets, winners with row numbers.
"""

from panelkit.sources.reference_sql import CLEAN_FUND_FLOWS, COERCE_PRICES, DEDUPE_TICKS, LATEST_QUOTE_REVISIONS

_TICK_SESSION_DAY = """
CASE WHEN CAST(ts AS TIME) > TIME '15:30:00' THEN CAST(ts AS DATE) + 1 ELSE CAST(ts AS DATE) END
"""

_VALID_PRINTS = f"""
SELECT *, {_TICK_SESSION_DAY} AS session_day FROM ({DEDUPE_TICKS}) AS d
WHERE price IS NOT NULL AND NOT isnan(price)
"""

# Weekly bars closing Friday 15:30: last print's price and time, print count.
RESAMPLE_TICKS_WEEKLY = f"""
WITH p AS (SELECT *, session_day + CAST((5 - isodow(session_day) + 7) % 7 AS INTEGER) AS bar_date
           FROM ({_VALID_PRINTS}) AS v),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY ts DESC, tick_id DESC) AS rn,
             count(*) OVER (PARTITION BY symbol, bar_date) AS prints FROM p)
SELECT symbol, bar_date, price AS value, ts AS last_ts, prints FROM r WHERE rn = 1
"""

# Weekday bars closing 15:30: last price, high, low, print count.
RESAMPLE_TICKS_DAILY = f"""
WITH p AS (SELECT *, CASE isodow(session_day) WHEN 6 THEN session_day + 2 WHEN 7 THEN session_day + 1
                          ELSE session_day END AS bar_date
           FROM ({_VALID_PRINTS}) AS v),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY ts DESC, tick_id DESC) AS rn,
             count(*) OVER (PARTITION BY symbol, bar_date) AS prints,
             max(price) OVER (PARTITION BY symbol, bar_date) AS high,
             min(price) OVER (PARTITION BY symbol, bar_date) AS low FROM p)
SELECT symbol, bar_date, price AS value, high, low, prints FROM r WHERE rn = 1
"""

# Realized volatility of print-to-print log returns per symbol and weekday cut-off bar.
REALIZED_VOLATILITY_DAILY = f"""
WITH p AS (SELECT symbol, tick_id, ts, price,
                  CASE isodow(session_day) WHEN 6 THEN session_day + 2 WHEN 7 THEN session_day + 1
                       ELSE session_day END AS bar_date
           FROM ({_VALID_PRINTS}) AS v WHERE price > 0),
r AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, bar_date ORDER BY ts, tick_id)) AS ret FROM p)
SELECT symbol, bar_date, count(*) AS prints, count(ret) AS returns,
       CASE WHEN count(ret) > 0 THEN sqrt(sum(ret * ret)) END AS realized_vol
FROM r GROUP BY symbol, bar_date
"""

_CURRENT_WITH_CLOSE = f"SELECT * FROM ({LATEST_QUOTE_REVISIONS}) AS c WHERE close IS NOT NULL"

# Friday-ending weekly closes of current vendor bars.
RESAMPLE_QUOTES_WEEKLY = f"""
WITH b AS (SELECT symbol, bar_date, close,
                  bar_date + CAST((5 - isodow(bar_date) + 7) % 7 AS INTEGER) AS week_date
           FROM ({_CURRENT_WITH_CLOSE}) AS c),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, week_date ORDER BY bar_date DESC) AS rn,
             count(*) OVER (PARTITION BY symbol, week_date) AS days FROM b)
SELECT symbol, week_date, close, days FROM r WHERE rn = 1
"""

# Calendar-month closes of current vendor bars.
RESAMPLE_QUOTES_MONTHLY = f"""
WITH b AS (SELECT symbol, bar_date, close, last_day(bar_date) AS month_end FROM ({_CURRENT_WITH_CLOSE}) AS c),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, month_end ORDER BY bar_date DESC) AS rn,
             count(*) OVER (PARTITION BY symbol, month_end) AS days FROM b)
SELECT symbol, month_end, close, days FROM r WHERE rn = 1
"""

# Week-over-week returns of each symbol's weekly closes.
WEEKLY_SYMBOL_RETURNS = f"""
WITH w AS ({RESAMPLE_QUOTES_WEEKLY}),
l AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY week_date) AS prev,
             row_number() OVER (PARTITION BY symbol ORDER BY week_date) AS k FROM w)
SELECT symbol, week_date, close,
       CASE WHEN k = 1 THEN 0.0 WHEN prev = 0 AND close = 0 THEN 0.0 WHEN prev = 0 THEN NULL
            ELSE close / prev - 1 END AS r_1w
FROM l
"""

_PRICE_PAIRS = f"""
SELECT DISTINCT series, price_date AS date FROM ({COERCE_PRICES}) AS t WHERE price_date IS NOT NULL
"""

# Latest cleaned flow of the matching category on or before each price date.
ATTACH_FLOWS_ASOF = rf"""
WITH pairs AS (SELECT series, date, lower(regexp_replace(series, '^\s+|\s+$', '', 'g')) AS k FROM ({_PRICE_PAIRS}) AS p),
flows AS ({CLEAN_FUND_FLOWS})
SELECT pairs.series, pairs.date, flows.flow_date, flows.flow
FROM pairs ASOF LEFT JOIN flows ON pairs.k = flows.category_key AND pairs.date >= flows.flow_date
"""

# Latest flow published by the end of each price date.
ATTACH_FLOWS_AS_PUBLISHED = rf"""
WITH pairs AS (SELECT series, date, lower(regexp_replace(series, '^\s+|\s+$', '', 'g')) AS k FROM ({_PRICE_PAIRS}) AS p),
flows AS (SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS k, flow_date, flow, published_at, flow_id
          FROM fund_flows WHERE flow IS NOT NULL),
cand AS (SELECT pairs.series, pairs.date, f.flow_date, f.flow, f.published_at,
                row_number() OVER (PARTITION BY pairs.series, pairs.date
                                   ORDER BY f.flow_date DESC, f.published_at DESC, f.flow_id DESC) AS rn
         FROM pairs JOIN flows f ON f.k = pairs.k AND f.published_at < CAST(pairs.date + 1 AS TIMESTAMP))
SELECT pairs.series, pairs.date, c.flow_date, c.flow, c.published_at
FROM pairs LEFT JOIN cand c ON c.series = pairs.series AND c.date = pairs.date AND c.rn = 1
"""

# Latest weekly volatility-index bar on or before each price date.
ATTACH_VOL_INDEX = f"""
WITH pairs AS ({_PRICE_PAIRS}),
bars AS (SELECT bar_date, value FROM ({RESAMPLE_TICKS_WEEKLY}) AS w WHERE symbol = 'VLX.IDX')
SELECT pairs.series, pairs.date, bars.bar_date AS vol_bar_date, bars.value AS vol_index
FROM pairs ASOF LEFT JOIN bars ON pairs.date >= bars.bar_date
"""

# Latest issue of every boosted-tree forecast with a value.
KEPT_BOOSTED_FORECASTS = """
WITH ranked AS (
  SELECT series, forecast_date, CASE WHEN isnan(predicted_return) THEN NULL ELSE predicted_return END AS predicted_return,
         row_number() OVER (PARTITION BY series, forecast_date ORDER BY made_at DESC, forecast_id DESC) AS rn
  FROM forecasts WHERE model = 'boosted_trees')
SELECT series, forecast_date, predicted_return FROM ranked WHERE rn = 1 AND predicted_return IS NOT NULL
"""

# Three best kept boosted forecasts per date, ties by series.
TOP_K_PER_DATE = f"""
WITH k AS ({KEPT_BOOSTED_FORECASTS}),
r AS (SELECT *, row_number() OVER (PARTITION BY forecast_date ORDER BY predicted_return DESC, series ASC) AS rank FROM k)
SELECT forecast_date, CAST(rank AS INTEGER) AS rank, series, predicted_return FROM r WHERE rank <= 3
"""
