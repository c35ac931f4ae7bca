WITH
--@ bars
valid AS (SELECT symbol, date, max(close) AS close FROM bars WHERE close IS NOT NULL GROUP BY symbol, date),
targets AS (SELECT DISTINCT symbol, DATE '2021-12-31' AS t FROM valid),
before AS (
    SELECT t.symbol, v.date, v.close FROM targets t
    ASOF JOIN valid v ON v.symbol = t.symbol AND t.t >= v.date
),
earliest AS (SELECT symbol, arg_min(date, date) AS date, arg_min(close, date) AS close FROM valid GROUP BY symbol),
done AS (SELECT 1)
SELECT e.symbol, coalesce(b.date, e.date) AS found_date, CASE WHEN b.date IS NULL THEN e.close ELSE b.close END AS close
FROM earliest e LEFT JOIN before b ON b.symbol = e.symbol
