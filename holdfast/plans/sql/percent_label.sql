WITH
--@ growth
done AS (SELECT 1)
SELECT symbol, CASE WHEN cagr_5y IS NOT NULL THEN CASE WHEN round(cagr_5y * 100, 2) < 0 THEN '-' ELSE '' END || CAST(CAST(abs(round(cagr_5y * 100, 2)) AS DECIMAL(38, 2)) AS VARCHAR) || '%' END AS label, round(cagr_5y * 100, 2) / 100 AS rate_rounded FROM rates
