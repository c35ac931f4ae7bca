--@ bars
price_start AS (
    SELECT symbol, min(date) AS f FROM bars
    WHERE close IS NOT NULL AND date <= {as_of}
    GROUP BY symbol
),
price_spine AS (
    SELECT symbol, CAST(unnest(generate_series(f, {as_of}, INTERVAL 1 DAY)) AS DATE) AS date
    FROM price_start
),
dense_prices AS (
    SELECT s.symbol, s.date,
        last_value(b.open IGNORE NULLS) OVER w AS open,
        last_value(b.high IGNORE NULLS) OVER w AS high,
        last_value(b.low IGNORE NULLS) OVER w AS low,
        last_value(b.close IGNORE NULLS) OVER w AS close,
        CAST(CASE WHEN dayofweek(s.date) IN (0, 6) THEN 0 ELSE coalesce(b.volume, 0) END AS BIGINT) AS volume
    FROM price_spine s LEFT JOIN bars b ON b.symbol = s.symbol AND b.date = s.date
    WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
