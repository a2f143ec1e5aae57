"""Reference SQL (DuckDB dialect) for the trade ingest, roll-up and merge jobs."""

from tickforge.plans.bars_sql import CLEAN_BARS_CTES
from tickforge.plans.features_sql import MYX_SERIES_CTES, TREND_COLS, _trend_ctes, P_SYM

VALID_TRADES_CTES = """
valid_trades AS (
  SELECT DISTINCT ON (trade_id) trade_id, exchange, symbol, ts, seq, price, quantity, received_at
  FROM trades
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND price > 0 AND quantity IS NOT NULL AND quantity > 0
  ORDER BY trade_id
),
trade_bars AS (
  SELECT exchange, symbol, CAST(ts AS DATE) AS bar_date,
    arg_min(price, {'t': ts, 's': seq, 'p': price}) AS open,
    max(price) AS high, min(price) AS low,
    arg_max(price, {'t': ts, 's': seq, 'p': price}) AS close,
    sum(quantity) AS volume, count(*) AS trades
  FROM valid_trades GROUP BY ALL
)"""

TRADES_INGEST_SQL = f"WITH {VALID_TRADES_CTES}\nSELECT * FROM valid_trades"

TRADES_QUARANTINE_SQL = """
WITH r AS (
  SELECT *, CASE WHEN symbol IS NULL THEN 'missing_symbol'
    WHEN price IS NULL OR price <= 0 THEN 'bad_price'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END AS reason
  FROM trades
)
SELECT trade_id, any_value(exchange) AS exchange, any_value(symbol) AS symbol, any_value(ts) AS ts,
  any_value(price) AS price, any_value(quantity) AS quantity, any_value(reason) AS reason, count(*) AS copies
FROM r WHERE reason IS NOT NULL GROUP BY trade_id
"""

TRADES_LATE_REPORT_SQL = """
WITH t AS (SELECT *, CAST(ts AS DATE) AS trade_date FROM trades)
SELECT exchange, trade_date, count(*) AS input_rows, count(DISTINCT trade_id) AS trades,
  count(*) - count(DISTINCT trade_id) AS copies,
  count(DISTINCT CASE WHEN received_at >= CAST(trade_date + INTERVAL 2 DAY AS TIMESTAMP) THEN trade_id END) AS late,
  max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM t GROUP BY exchange, trade_date
"""

BARS_DAILY_SQL = f"WITH {VALID_TRADES_CTES}\nSELECT * FROM trade_bars"

BARS_VENDOR_RECONCILE_SQL = f"""WITH {CLEAN_BARS_CTES}, {VALID_TRADES_CTES}
SELECT v.exchange, v.symbol, v.bar_date, v.close AS vendor_close, t.close AS trade_close,
  t.close - v.close AS close_diff, v.volume AS vendor_volume, t.volume AS trade_volume,
  coalesce(v.open = t.open AND v.high = t.high AND v.low = t.low AND v.close = t.close AND v.volume = t.volume, false) AS matches
FROM clean_bars v JOIN trade_bars t USING (exchange, symbol, bar_date)
"""

MERGED_BARS_CTES = f"""{CLEAN_BARS_CTES}, {VALID_TRADES_CTES},
merged_bars AS (
  SELECT coalesce(t.exchange, v.exchange) AS exchange, coalesce(t.symbol, v.symbol) AS symbol,
    coalesce(t.bar_date, v.bar_date) AS bar_date,
    CASE WHEN t.exchange IS NOT NULL THEN t.open ELSE v.open END AS open,
    CASE WHEN t.exchange IS NOT NULL THEN t.high ELSE v.high END AS high,
    CASE WHEN t.exchange IS NOT NULL THEN t.low ELSE v.low END AS low,
    CASE WHEN t.exchange IS NOT NULL THEN t.close ELSE v.close END AS close,
    CASE WHEN t.exchange IS NOT NULL THEN t.volume ELSE v.volume END AS volume,
    CASE WHEN t.exchange IS NOT NULL THEN 'trades' ELSE 'vendor' END AS source
  FROM clean_bars v FULL OUTER JOIN trade_bars t
    ON v.exchange = t.exchange AND v.symbol = t.symbol AND v.bar_date = t.bar_date
)"""

BARS_UPSERT_FROM_TRADES_SQL = f"WITH {MERGED_BARS_CTES}\nSELECT * FROM merged_bars"

_MERGED_SERIES = MYX_SERIES_CTES.replace(CLEAN_BARS_CTES + ",", "").replace("FROM clean_bars WHERE exchange = 'MYX'", "FROM merged_bars WHERE exchange = 'MYX'")

TREND_FEATURES_INCREMENTAL_SQL = f"""WITH {MERGED_BARS_CTES},{_MERGED_SERIES},{_trend_ctes('series', P_SYM)}
SELECT {TREND_COLS} FROM trend"""

TRADE_QUANTITY_EXACT_SQL = f"""WITH {VALID_TRADES_CTES}
SELECT exchange, symbol, count(*) AS trades,
  quantile_disc(quantity, 0.5) AS q50, quantile_disc(quantity, 0.9) AS q90, quantile_disc(quantity, 0.99) AS q99
FROM valid_trades GROUP BY exchange, symbol"""

ACTIVE_SYMBOLS_EXACT_SQL = f"""WITH {VALID_TRADES_CTES}
SELECT exchange, CAST(ts AS DATE) AS trade_date, count(*) AS trades, CAST(count(DISTINCT symbol) AS DOUBLE) AS symbols_est
FROM valid_trades GROUP BY ALL"""

BARS_HISTORY_SQL = f"""WITH {CLEAN_BARS_CTES},
wanted AS (SELECT DISTINCT upper(symbol) AS symbol FROM requests WHERE symbol IS NOT NULL),
ranked AS (
  SELECT c.symbol, bar_date, open, high, low, close, volume,
    row_number() OVER (PARTITION BY c.symbol ORDER BY bar_date DESC) AS rdesc
  FROM clean_bars c JOIN wanted w ON c.symbol = w.symbol WHERE c.exchange = 'MYX'
)
SELECT symbol, bar_date, open, high, low, close, volume FROM ranked WHERE rdesc <= 2000"""

# Stream bars: trades count if they arrive before the end of the next day; later ones are dropped.
TRADES_STREAM_DAILY_BARS_SQL = f"""WITH {VALID_TRADES_CTES},
t AS (
  SELECT *, CAST(ts AS DATE) AS bar_date,
    received_at < CAST(CAST(ts AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS counted
  FROM valid_trades
),
bars AS (
  SELECT exchange, symbol, bar_date,
    arg_min(price, {{'t': ts, 's': seq, 'p': price}}) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, {{'t': ts, 's': seq, 'p': price}}) AS close, sum(quantity) AS volume, count(*) AS trades
  FROM t WHERE counted GROUP BY ALL
),
dropped AS (SELECT exchange, symbol, bar_date, count(*) AS dropped FROM t WHERE NOT counted GROUP BY ALL)
SELECT b.*, coalesce(d.dropped, 0) AS dropped FROM bars b LEFT JOIN dropped d USING (exchange, symbol, bar_date)"""
