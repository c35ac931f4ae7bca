WITH
--@ matches
parts AS (
    SELECT *, split_part(symbol, '.', 1) AS instrument,
        CASE WHEN strpos(symbol, '.') > 0 THEN string_split(symbol, '.')[-1] END AS exchange
    FROM matches
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY instrument ORDER BY requested_at DESC, search_id DESC, position) AS ri,
        row_number() OVER (PARTITION BY exchange, region ORDER BY requested_at DESC, search_id DESC, position) AS re
    FROM parts
),
ins AS (SELECT instrument, name, type FROM ranked WHERE ri = 1),
exch AS (SELECT exchange, region, market_open, market_close, currency FROM ranked WHERE re = 1 AND exchange IS NOT NULL),
lst AS (SELECT DISTINCT instrument, exchange FROM parts WHERE exchange IS NOT NULL),
done AS (SELECT 1)
SELECT l.instrument AS symbol, i.name, i.type, l.exchange AS exchange_symbol, e.region, e.market_open, e.market_close, e.currency
FROM lst l LEFT JOIN ins i ON i.instrument IS NOT DISTINCT FROM l.instrument
LEFT JOIN exch e ON e.exchange = l.exchange
