entries AS (
    SELECT e.*,
        CAST(CASE WHEN regexp_full_match(purchase_date,
                '[0-9]{4}-(1[0-2]|0?[1-9])-(3[01]|[12][0-9]|0?[1-9])')
            THEN try_strptime(purchase_date, '%Y-%m-%d') END AS DATE) AS parsed_date,
        regexp_full_match(trim(quantity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(trim(quantity) AS DOUBLE) <> 0 AS quantity_ok,
        regexp_full_match(trim(purchase_price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(trim(purchase_price) AS DOUBLE) <> 0 AS price_ok,
        regexp_full_match(trim(cost_of_buy), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(trim(cost_of_buy) AS DOUBLE) <> 0 AS fee_ok,
        regexp_full_match(trim(exchange_rate), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(trim(exchange_rate) AS DOUBLE) <> 0 AS rate_ok
    FROM purchase_entries e
),
judged AS (
    SELECT *,
        CASE
            WHEN symbol = '' OR symbol = 'Select Symbol' THEN 'symbol_missing'
            WHEN quantity = '' OR NOT quantity_ok THEN 'quantity_missing'
            WHEN purchase_price = '' OR NOT price_ok THEN 'purchase_price_missing'
            WHEN purchase_date = '' OR purchase_date = 'YYYY-mm-dd' THEN 'purchase_date_missing'
            WHEN cost_of_buy = '' OR NOT fee_ok THEN 'cost_of_buy_missing'
            WHEN currency = '' OR currency = 'e.g. ''EUR''' THEN 'currency_missing'
            WHEN exchange_rate = '' OR NOT rate_ok THEN 'exchange_rate_missing'
            WHEN broker = '' THEN 'broker_missing'
            WHEN parsed_date IS NULL THEN 'bad_date'
            WHEN currency NOT IN ('USD', 'EUR') THEN 'bad_currency'
        END AS reject_reason
    FROM entries
),
normalized AS (
    SELECT entry_id, entered_at, symbol, parsed_date AS date_bought,
        CAST(round_even(CAST(trim(purchase_price) AS DECIMAL(38, 20)), 10) AS DECIMAL(20, 10)) AS price,
        CAST(round_even(CAST(trim(quantity) AS DECIMAL(38, 20)), 10) AS DECIMAL(20, 10)) AS amount,
        CAST(round_even(CAST(trim(cost_of_buy) AS DECIMAL(38, 20)), 10) AS DECIMAL(20, 10)) AS cost_of_buy,
        currency,
        CAST(round_even(CAST(trim(exchange_rate) AS DECIMAL(38, 28)), 19) AS DECIMAL(38, 19)) AS exchange_rate,
        broker
    FROM judged WHERE reject_reason IS NULL
),
ledger AS (
    SELECT symbol, date_bought, price, amount, cost_of_buy, currency, exchange_rate, broker FROM (
        SELECT n.*, row_number() OVER (
            PARTITION BY symbol, date_bought, price, broker ORDER BY entered_at DESC, entry_id DESC) AS rn
        FROM normalized n WHERE symbol IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)
    ) WHERE rn = 1
),
