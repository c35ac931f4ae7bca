--@ payload_bars
day_bars AS (
    SELECT ingest_date, symbol, date, open, high, low, close, volume FROM (
        SELECT p.*, row_number() OVER (PARTITION BY ingest_date, symbol, date ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM price_bars p WHERE date <= ingest_date
    ) WHERE rn = 1
),
day_starts AS (
    SELECT ingest_date, symbol, min(date) AS f FROM day_bars WHERE close IS NOT NULL GROUP BY ALL
),
day_dense AS (
    SELECT s.ingest_date, s.symbol, s.date,
        last_value(b.open IGNORE NULLS) OVER w AS open,
        last_value(b.high IGNORE NULLS) OVER w AS high,
        last_value(b.low IGNORE NULLS) OVER w AS low,
        last_value(b.close IGNORE NULLS) OVER w AS close,
        CAST(CASE WHEN dayofweek(s.date) IN (0, 6) THEN 0 ELSE coalesce(b.volume, 0) END AS BIGINT) AS volume
    FROM (
        SELECT ingest_date, symbol,
            CAST(unnest(generate_series(f, ingest_date, INTERVAL 1 DAY)) AS DATE) AS date
        FROM day_starts
    ) s
    LEFT JOIN day_bars b ON b.ingest_date = s.ingest_date AND b.symbol = s.symbol AND b.date = s.date
    WINDOW w AS (PARTITION BY s.ingest_date, s.symbol ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fx_day_bars AS (
    SELECT ingest_date, from_currency, to_currency, date, open, high, low, close FROM (
        SELECT p.*, row_number() OVER (PARTITION BY ingest_date, from_currency, to_currency, date
                                       ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM fx_payload_bars p WHERE date <= ingest_date
    ) WHERE rn = 1
),
fx_day_starts AS (
    SELECT ingest_date, from_currency, to_currency, min(date) AS f FROM fx_day_bars WHERE close IS NOT NULL GROUP BY ALL
),
fx_day_dense AS (
    SELECT s.ingest_date, s.from_currency, s.to_currency, s.date,
        last_value(b.open IGNORE NULLS) OVER w AS open,
        last_value(b.high IGNORE NULLS) OVER w AS high,
        last_value(b.low IGNORE NULLS) OVER w AS low,
        last_value(b.close IGNORE NULLS) OVER w AS close
    FROM (
        SELECT ingest_date, from_currency, to_currency,
            CAST(unnest(generate_series(f, ingest_date, INTERVAL 1 DAY)) AS DATE) AS date
        FROM fx_day_starts
    ) s
    LEFT JOIN fx_day_bars b ON b.ingest_date = s.ingest_date AND b.from_currency = s.from_currency
        AND b.to_currency = s.to_currency AND b.date = s.date
    WINDOW w AS (PARTITION BY s.ingest_date, s.from_currency, s.to_currency ORDER BY s.date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
