lots AS (
    SELECT * FROM trades WHERE date_bought <= {as_of}
),
lot_day_sums AS (
    SELECT symbol, date_bought,
        sum(amount) AS units,
        sum(price * amount) AS local_cost,
        sum(CAST(price * amount AS DECIMAL(28, 12)) * CAST(exchange_rate AS DECIMAL(18, 10))) AS base_cost,
        sum(CAST(exchange_rate AS DECIMAL(18, 10)) * amount) AS rate_weight
    FROM lots GROUP BY symbol, date_bought
),
lot_cumulative AS (
    SELECT symbol, date_bought,
        sum(units) OVER w AS units, sum(local_cost) OVER w AS local_cost,
        sum(base_cost) OVER w AS base_cost, sum(rate_weight) OVER w AS rate_weight
    FROM lot_day_sums
    WINDOW w AS (PARTITION BY symbol ORDER BY date_bought ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
first_currency AS (
    SELECT l.symbol, min(l.currency) AS currency FROM lots l
    WHERE l.date_bought = (SELECT min(m.date_bought) FROM lots m WHERE m.symbol = l.symbol)
    GROUP BY l.symbol
),
holding_days AS (
    SELECT symbol,
        CAST(unnest(generate_series(min(date_bought), {as_of}, INTERVAL 1 DAY)) AS DATE) AS date
    FROM lots GROUP BY symbol
),
positions AS (
    SELECT d.symbol, d.date, fc.currency,
        CAST(c.units AS DECIMAL(30, 10)) AS units,
        CAST(c.local_cost AS DECIMAL(38, 10)) AS local_cost,
        CAST(c.base_cost AS DECIMAL(38, 10)) AS base_cost,
        CAST(c.rate_weight AS DECIMAL(38, 10)) AS rate_weight
    FROM holding_days d
    ASOF JOIN lot_cumulative c ON c.symbol = d.symbol AND d.date >= c.date_bought
    JOIN first_currency fc ON fc.symbol = d.symbol
),
