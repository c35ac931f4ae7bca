WITH
--@ matches
done AS (SELECT 1)
SELECT search_id, position, symbol, name, type, region, market_open, market_close, timezone, currency FROM matches
