--@ fx_bars
fx_start AS (
    SELECT from_currency, to_currency, min(date) AS f FROM fx_bars
    WHERE close IS NOT NULL GROUP BY ALL
),
fx_spine AS (
    SELECT from_currency, to_currency,
        CAST(unnest(generate_series(f, {as_of}, INTERVAL 1 DAY)) AS DATE) AS date
    FROM fx_start
),
dense_fx AS (
    SELECT s.from_currency, s.to_currency, s.date,
        last_value(b.open IGNORE NULLS) OVER w AS open,
        last_value(b.high IGNORE NULLS) OVER w AS high,
        last_value(b.low IGNORE NULLS) OVER w AS low,
        last_value(b.close IGNORE NULLS) OVER w AS close
    FROM fx_spine s LEFT JOIN fx_bars b
        ON b.from_currency = s.from_currency AND b.to_currency = s.to_currency AND b.date = s.date
    WINDOW w AS (PARTITION BY s.from_currency, s.to_currency ORDER BY s.date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
