WITH
--@ growth
done AS (SELECT 1)
SELECT symbol, cagr_all_time, cagr_1y, cagr_5y,
    CASE WHEN cagr_all_time IS NOT NULL THEN CASE WHEN round(cagr_all_time * 100, 2) < 0 THEN '-' ELSE '' END || CAST(CAST(abs(round(cagr_all_time * 100, 2)) AS DECIMAL(38, 2)) AS VARCHAR) || '%' END AS label_all_time,
    CASE WHEN cagr_1y IS NOT NULL THEN CASE WHEN round(cagr_1y * 100, 2) < 0 THEN '-' ELSE '' END || CAST(CAST(abs(round(cagr_1y * 100, 2)) AS DECIMAL(38, 2)) AS VARCHAR) || '%' END AS label_1y,
    CASE WHEN cagr_5y IS NOT NULL THEN CASE WHEN round(cagr_5y * 100, 2) < 0 THEN '-' ELSE '' END || CAST(CAST(abs(round(cagr_5y * 100, 2)) AS DECIMAL(38, 2)) AS VARCHAR) || '%' END AS label_5y
FROM rates
