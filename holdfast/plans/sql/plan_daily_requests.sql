WITH listed AS (
    SELECT * FROM listings WHERE io_symbol IN (SELECT symbol FROM instruments)
),
modes AS (
    SELECT l.symbol,
        CASE WHEN q.latest_date IS NULL OR {as_of} - q.latest_date > 90 THEN 'full' ELSE 'compact' END AS output_size
    FROM (SELECT DISTINCT io_symbol AS symbol FROM listed) l
    LEFT JOIN (SELECT symbol, max(date) AS latest_date FROM quotes GROUP BY symbol) q ON q.symbol = l.symbol
),
primary_ex AS (SELECT io_symbol AS symbol, max(exchange_symbol) AS exchange_symbol FROM listed GROUP BY io_symbol)
SELECT p.symbol, p.exchange_symbol, m.output_size,
    'function=TIME_SERIES_DAILY&symbol=' || p.symbol || '.' || p.exchange_symbol || '&outputsize=' || m.output_size AS request
FROM primary_ex p JOIN modes m ON m.symbol = p.symbol
UNION ALL
SELECT 'USD_EUR', NULL, 'full', 'function=FX_DAILY&from_symbol=USD&to_symbol=EUR&outputsize=full'
