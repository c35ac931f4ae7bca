SELECT * FROM (
SELECT 'exchanges' AS table_name, count(*) AS row_count,
    count(*) FILTER (symbol IS NULL OR region IS NULL) AS null_key_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol, region FROM exchanges)) AS surplus_rows,
    (SELECT count(*) FROM (SELECT symbol, region FROM (SELECT DISTINCT * FROM exchanges) GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys,
    NULL::BIGINT AS orphan_rows
FROM exchanges
UNION ALL
SELECT 'instruments', count(*), count(*) FILTER (symbol IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol FROM instruments)),
    (SELECT count(*) FROM (SELECT symbol FROM (SELECT DISTINCT * FROM instruments) GROUP BY ALL HAVING count(*) > 1)),
    NULL
FROM instruments
UNION ALL
SELECT 'listings', count(*), count(*) FILTER (io_symbol IS NULL OR exchange_symbol IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT io_symbol, exchange_symbol FROM listings)),
    0,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = l.io_symbol)
        OR NOT EXISTS (SELECT 1 FROM exchanges e WHERE e.symbol = l.exchange_symbol))
FROM listings l
UNION ALL
SELECT 'quotes', count(*), count(*) FILTER (symbol IS NULL OR date IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol, date FROM quotes)),
    (SELECT count(*) FROM (SELECT symbol, date FROM (SELECT DISTINCT * FROM quotes) GROUP BY ALL HAVING count(*) > 1)),
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = q.symbol))
FROM quotes q
UNION ALL
SELECT 'fx_quotes', count(*), count(*) FILTER (from_currency IS NULL OR to_currency IS NULL OR date IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT from_currency, to_currency, date FROM fx_quotes)),
    (SELECT count(*) FROM (SELECT from_currency, to_currency, date FROM (SELECT DISTINCT * FROM fx_quotes) GROUP BY ALL HAVING count(*) > 1)),
    NULL
FROM fx_quotes
UNION ALL
SELECT 'trades', count(*), count(*) FILTER (symbol IS NULL OR date_bought IS NULL OR price IS NULL OR broker IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol, date_bought, price, broker FROM trades)),
    (SELECT count(*) FROM (SELECT symbol, date_bought, price, broker FROM (SELECT DISTINCT * FROM trades) GROUP BY ALL HAVING count(*) > 1)),
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = t.symbol))
FROM trades t
)
