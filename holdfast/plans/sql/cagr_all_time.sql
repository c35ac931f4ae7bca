WITH
--@ growth
done AS (SELECT 1)
SELECT symbol, f AS first_date, l AS last_date, n_all AS months, cagr_all_time AS cagr FROM rates
