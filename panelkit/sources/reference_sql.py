"""Reference SQL (DuckDB) for the source-table jobs, used by the tests.

Each constant is a complete query over views named after the landed tables
(``index_prices``, ``fund_flows``, ``quotes``, ``source_preferences``,
``ticks``).  They are written independently of the Spark code: row numbers
instead of struct maxima, plain predicates instead of shifted timestamps.
"""

_TYPED = r"""
WITH trimmed AS (
  SELECT series, price_date AS raw_date, price AS raw_price,
         regexp_replace(price_date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(price, '^\s+|\s+$', '', 'g') AS p
  FROM index_prices),
typed AS (
  SELECT series, raw_date, raw_price,
         CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS price_date,
         CASE WHEN regexp_matches(p, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
               AND NOT isinf(TRY_CAST(p AS DOUBLE))
              THEN TRY_CAST(p AS DOUBLE) END AS price
  FROM trimmed)
"""

# Typed landed prices: trimmed ISO dates and plain decimals, anything else NULL.
COERCE_PRICES = _TYPED + """
SELECT series, price_date, price FROM typed
"""

# Rows whose date or price cannot be read, with the original text and the reason.
QUARANTINE_BAD_PRICES = _TYPED + """
SELECT series, raw_date AS price_date, raw_price AS price,
       CASE WHEN price_date IS NULL THEN 'bad_date' ELSE 'bad_price' END AS reason
FROM typed WHERE price_date IS NULL OR price IS NULL
"""

# One row per print id (copies are identical).
DEDUPE_TICKS = """
SELECT DISTINCT tick_id, symbol, ts, price, size, received_at FROM ticks
"""

# Prints, late prints (over 5 minutes) and the worst delay per symbol and day.
LATE_TICK_COUNTS = f"""
WITH prints AS ({DEDUPE_TICKS})
SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS prints,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 5 MINUTE) AS late_prints,
       max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS max_delay_seconds
FROM prints GROUP BY symbol, CAST(ts AS DATE)
"""

# Latest revision per normalized category and month.
CLEAN_FUND_FLOWS = r"""
WITH keyed AS (
  SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category_key, flow_date, flow, published_at, flow_id
  FROM fund_flows WHERE flow IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_key, flow_date ORDER BY published_at DESC, flow_id DESC) AS rn
  FROM keyed)
SELECT category_key, flow_date, flow, published_at, flow_id FROM ranked WHERE rn = 1
"""

# Current version of every vendor bar.
LATEST_QUOTE_REVISIONS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                               ORDER BY as_of DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                        high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
                                        volume DESC NULLS LAST) AS rn
  FROM quotes)
SELECT symbol, bar_date, open, high, low, close, adj_close, volume, as_of FROM ranked WHERE rn = 1
"""

# Span, bars, versions, restated bars and NULL closes per symbol.
SERIES_COVERAGE = f"""
WITH versions AS (SELECT symbol, bar_date, count(*) AS n FROM (SELECT DISTINCT * FROM quotes) GROUP BY symbol, bar_date),
current AS ({LATEST_QUOTE_REVISIONS}),
per_symbol AS (SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date,
                      count(DISTINCT bar_date) AS bars, count(*) AS versions FROM quotes GROUP BY symbol)
SELECT p.symbol, p.first_date, p.last_date, p.bars, p.versions,
       (SELECT count(*) FROM versions v WHERE v.symbol = p.symbol AND v.n > 1) AS restated_bars,
       (SELECT count(*) FROM current c WHERE c.symbol = p.symbol AND c.close IS NULL) AS null_close_bars
FROM per_symbol p
"""

_CURRENT_CLOSES = f"""
SELECT symbol, bar_date, close FROM ({LATEST_QUOTE_REVISIONS}) AS cur WHERE bar_date >= DATE '2018-01-01'
"""

# Every preferred symbol's current closes from the start date, labelled with its series.
NORMALIZE_QUOTES = f"""
SELECT c.bar_date AS date, p.series, p.symbol, p.priority, c.close AS price
FROM (SELECT DISTINCT series, symbol, priority FROM source_preferences) p
JOIN ({_CURRENT_CLOSES}) c ON c.symbol = p.symbol
"""

# Per series the first symbol by priority with any bar since the start date.
PICK_PRICE_SOURCE = """
WITH has AS (SELECT symbol, count(DISTINCT bar_date) AS bars FROM quotes
             WHERE bar_date >= DATE '2018-01-01' GROUP BY symbol),
ranked AS (SELECT p.series, p.symbol, p.priority, h.bars,
                  row_number() OVER (PARTITION BY p.series ORDER BY p.priority, p.symbol) AS rn
           FROM (SELECT DISTINCT series, symbol, priority FROM source_preferences) p JOIN has h ON h.symbol = p.symbol)
SELECT series, symbol, priority, bars FROM ranked WHERE rn = 1
"""

# Long price table: each series' whole history from its chosen symbol.
FETCH_INDEX_PRICES = f"""
SELECT c.bar_date AS date, s.series, s.symbol, c.close AS price
FROM ({PICK_PRICE_SOURCE}) s JOIN ({_CURRENT_CLOSES}) c ON c.symbol = s.symbol
ORDER BY s.series, c.bar_date
"""

# Months, revised months, mean absolute revision and publication lag per category.
FLOW_REVISION_REPORT = r"""
WITH keyed AS (
  SELECT DISTINCT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS k, flow_date, flow, published_at, flow_id
  FROM fund_flows WHERE flow IS NOT NULL),
m AS (
  SELECT k, flow_date, count(DISTINCT flow_id) AS records,
         arg_min(flow, (published_at, flow_id)) AS first_flow, arg_max(flow, (published_at, flow_id)) AS last_flow,
         min(published_at) AS first_published
  FROM keyed GROUP BY k, flow_date)
SELECT k AS category_key, count(*) AS months, count(*) FILTER (WHERE records > 1) AS revised_months,
       avg(abs(last_flow - first_flow)) FILTER (WHERE records > 1) AS mean_abs_revision,
       avg(epoch(first_published - CAST(flow_date AS TIMESTAMP)) / 86400.0) AS mean_publication_lag_days
FROM m GROUP BY k
"""
