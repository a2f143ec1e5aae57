"""Reference SQL (DuckDB dialect) for the bar ingest jobs, over tables named as the inputs.

A NaN test is written as "not finite and not infinite": DuckDB's isnan misses
some NaN bit patterns read from Parquet.

These state the jobs' results independently of the Spark code and serve as
test oracles. Fragments are shared as CTE text so every statement is whole.
"""

# Clean vendor bars: date rule, price checks, latest delivery per key (a missing
# volume ranks below any volume when two deliveries tie on everything else).
CLEAN_BARS_CTES = r"""
raw_bars AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(datetime), '^(\d{4}-\d{1,2}-\d{1,2})([ T]\d{2}:\d{2}:\d{2})?$')
      THEN CAST(try_strptime(regexp_extract(trim(datetime), '^(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE)
    END AS bar_date
  FROM bars
),
classified_bars AS (
  SELECT *,
    CASE
      WHEN bar_date IS NULL THEN 'bad_datetime'
      WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
        OR (NOT isfinite(open) AND NOT isinf(open)) OR (NOT isfinite(high) AND NOT isinf(high)) OR (NOT isfinite(low) AND NOT isinf(low)) OR (NOT isfinite(close) AND NOT isinf(close)) THEN 'missing_price'
      WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
      WHEN high < low THEN 'high_below_low'
    END AS reason
  FROM raw_bars
),
clean_bars AS (
  SELECT exchange, symbol, bar_date,
    b.open AS open, b.high AS high, b.low AS low, b.close AS close, b.volume AS volume, b.fetched_at AS fetched_at
  FROM (
    SELECT exchange, symbol, bar_date,
      arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume, 'fetched_at': fetched_at},
              {'f': fetched_at, 'c': close, 'o': open, 'h': high, 'l': low, 'v': coalesce(volume, '-inf'::DOUBLE)}) AS b
    FROM classified_bars WHERE reason IS NULL
    GROUP BY exchange, symbol, bar_date
  )
)
"""

BARS_INGEST_SQL = f"""
WITH {CLEAN_BARS_CTES}
SELECT exchange, symbol, bar_date, open, high, low, close, volume, fetched_at FROM clean_bars
"""

BARS_QUARANTINE_SQL = f"""
WITH {CLEAN_BARS_CTES}
SELECT symbol, exchange, datetime, open, high, low, close, volume, fetched_at, reason
FROM classified_bars WHERE reason IS NOT NULL
"""

BAR_VERSIONS_CTES = r"""
bar_versions AS (
  SELECT DISTINCT exchange, symbol, bar_date, open, high, low, close, volume, fetched_at
  FROM classified_bars WHERE reason IS NULL
),
restated AS (
  SELECT exchange, symbol, bar_date,
    count(*) AS versions,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    arg_min(close, {'f': fetched_at, 'nc': -close}) AS first_close,
    arg_max(close, {'f': fetched_at, 'c': close}) AS last_close
  FROM bar_versions
  GROUP BY exchange, symbol, bar_date
  HAVING count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}) > 1
)
"""

BARS_RESTATEMENTS_SQL = f"""
WITH {CLEAN_BARS_CTES}, {BAR_VERSIONS_CTES}
SELECT * FROM restated
"""

BARS_QUALITY_SUMMARY_SQL = f"""
WITH {CLEAN_BARS_CTES}, {BAR_VERSIONS_CTES},
counts AS (
  SELECT exchange, symbol,
    count(*) AS input_rows,
    sum(CASE WHEN bar_date IS NULL THEN 1 ELSE 0 END) AS bad_datetime,
    sum(CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
      OR (NOT isfinite(open) AND NOT isinf(open)) OR (NOT isfinite(high) AND NOT isinf(high)) OR (NOT isfinite(low) AND NOT isinf(low)) OR (NOT isfinite(close) AND NOT isinf(close)) THEN 1 ELSE 0 END) AS missing_price,
    sum(CASE WHEN NOT (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
      OR (NOT isfinite(open) AND NOT isinf(open)) OR (NOT isfinite(high) AND NOT isinf(high)) OR (NOT isfinite(low) AND NOT isinf(low)) OR (NOT isfinite(close) AND NOT isinf(close)))
      AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) THEN 1 ELSE 0 END) AS bad_price,
    sum(CASE WHEN NOT (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
      OR (NOT isfinite(open) AND NOT isinf(open)) OR (NOT isfinite(high) AND NOT isinf(high)) OR (NOT isfinite(low) AND NOT isinf(low)) OR (NOT isfinite(close) AND NOT isinf(close)))
      AND high < low THEN 1 ELSE 0 END) AS high_below_low
  FROM classified_bars GROUP BY exchange, symbol
),
distinct_rows AS (
  SELECT exchange, symbol, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM bars) GROUP BY exchange, symbol
),
restated_n AS (SELECT exchange, symbol, count(*) AS restated_bars FROM restated GROUP BY exchange, symbol),
clean_n AS (SELECT exchange, symbol, count(*) AS clean_bars FROM clean_bars GROUP BY exchange, symbol)
SELECT c.exchange, c.symbol, c.input_rows, c.input_rows - d.n_distinct AS duplicate_rows,
  c.bad_datetime, c.missing_price, c.bad_price, c.high_below_low,
  coalesce(r.restated_bars, 0) AS restated_bars, coalesce(k.clean_bars, 0) AS clean_bars
FROM counts c
JOIN distinct_rows d USING (exchange, symbol)
LEFT JOIN restated_n r USING (exchange, symbol)
LEFT JOIN clean_n k USING (exchange, symbol)
"""

SYMBOL_COVERAGE_SQL = f"""
WITH {CLEAN_BARS_CTES}
SELECT exchange, symbol, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS bars,
  CAST(least(count(*), 2000) AS INTEGER) AS series_bars,
  CAST(least(count(*), 2000) - floor(0.8 * least(count(*), 2000)) - 1 AS INTEGER) AS max_lookback
FROM clean_bars GROUP BY exchange, symbol
"""

BARS_GAP_REPORT_SQL = f"""
WITH {CLEAN_BARS_CTES},
hol AS (SELECT DISTINCT exchange, holiday FROM holidays),
spans AS (SELECT exchange, symbol, min(bar_date) AS f, max(bar_date) AS l FROM clean_bars GROUP BY ALL),
days AS (
  SELECT exchange, symbol, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS bar_date FROM spans
),
missing AS (
  SELECT d.exchange, d.symbol, d.bar_date, 'missing' AS kind FROM days d
  WHERE isodow(d.bar_date) <= 5
    AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.exchange = d.exchange AND h.holiday = d.bar_date)
    AND NOT EXISTS (SELECT 1 FROM clean_bars c WHERE c.exchange = d.exchange AND c.symbol = d.symbol AND c.bar_date = d.bar_date)
),
closed AS (
  SELECT c.exchange, c.symbol, c.bar_date, 'closed_day' AS kind FROM clean_bars c
  WHERE isodow(c.bar_date) > 5
    OR EXISTS (SELECT 1 FROM hol h WHERE h.exchange = c.exchange AND h.holiday = c.bar_date)
)
SELECT * FROM missing UNION ALL SELECT * FROM closed
"""

DATE_TEXT_REFORMAT_SQL = r"""
SELECT DISTINCT datetime AS date_text,
  CASE WHEN regexp_matches(datetime, '^\d{4}-\d{1,2}-\d{1,2}$')
    THEN strftime(try_strptime(datetime, '%Y-%m-%d'), '%Y-%m-%d 00:00:00') END AS reformatted
FROM bars WHERE datetime IS NOT NULL
"""
