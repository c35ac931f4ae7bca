WITH
--@ bars
done AS (SELECT 1)
SELECT symbol, min(date) AS first_date FROM bars WHERE close IS NOT NULL GROUP BY symbol
