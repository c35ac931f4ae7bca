WITH
--@ pooled
done AS (SELECT 1)
SELECT cagr_all_time, cagr_1y, cagr_5y FROM pooled_rates
