--@ dense_prices
--@ dense_fx
--@ positions
valued AS (
    SELECT p.*,
        CAST(coalesce(fx.close, 1) AS DECIMAL(38, 19)) AS rate,
        pr.close AS value_single_io
    FROM positions p
    LEFT JOIN dense_fx fx
        ON fx.from_currency = p.currency AND fx.to_currency = 'EUR' AND fx.date = p.date
    LEFT JOIN dense_prices pr ON pr.symbol = p.symbol AND pr.date = p.date
),
split AS (
    SELECT *,
        value_single_io * units AS total_value,
        CAST(local_cost AS DECIMAL(24, 10)) * CAST(rate AS DECIMAL(14, 10)) AS local_at_rate,
        CAST(base_cost * 10000000000 AS HUGEINT) AS base_scaled,
        CAST(units * 10000000000 AS HUGEINT) AS units_scaled
    FROM valued
),
facts AS (
    SELECT
        CAST(year(date) * 10000 + day(date) * 100 + month(date) AS INTEGER) AS date_id,
        date, symbol, currency,
        rate AS currency_exchange_rate,
        CAST(base_cost AS DECIMAL(38, 10)) AS total_investment,
        CAST(local_cost AS DECIMAL(38, 10)) AS local_total_investment,
        CAST(total_value AS DECIMAL(38, 10)) AS total_value,
        CAST(units AS DECIMAL(38, 10)) AS number_owned,
        CAST(CASE WHEN units_scaled <> 0 THEN
            sign(base_scaled) * sign(units_scaled)
            * ((2 * abs(base_scaled) * 10000000000 + abs(units_scaled)) // (2 * abs(units_scaled)))
        END AS DECIMAL(28, 0)) * CAST(0.0000000001 AS DECIMAL(11, 10)) AS avg_raw,
        CAST(value_single_io AS DECIMAL(20, 10)) AS value_single_io,
        CAST(total_value - local_at_rate AS DECIMAL(38, 10)) AS product_profit,
        CAST(local_at_rate - base_cost AS DECIMAL(38, 10)) AS currency_profit,
        CAST(total_value - base_cost AS DECIMAL(38, 10)) AS unrealized_total_profit
    FROM split
),
daily_result AS (
    SELECT date_id, date, symbol, currency, currency_exchange_rate,
        CAST(total_investment AS DECIMAL(20, 10)) AS total_investment,
        CAST(local_total_investment AS DECIMAL(20, 10)) AS local_total_investment,
        CAST(total_value AS DECIMAL(20, 10)) AS total_value,
        CAST(number_owned AS DECIMAL(20, 10)) AS number_owned,
        CAST(avg_raw AS DECIMAL(20, 10)) AS avg_buy_price,
        value_single_io,
        CAST(product_profit AS DECIMAL(20, 10)) AS product_profit,
        CAST(currency_profit AS DECIMAL(20, 10)) AS currency_profit,
        CAST(unrealized_total_profit AS DECIMAL(20, 10)) AS unrealized_total_profit
    FROM facts
),
