WITH
--@ positions
done AS (SELECT 1)
SELECT symbol, date, currency, units, local_cost, base_cost, rate_weight FROM positions
