WITH
--@ matches
done AS (SELECT 1)
SELECT search_id, position, symbol, split_part(symbol, '.', 1) AS instrument,
    CASE WHEN strpos(symbol, '.') > 0 THEN string_split(symbol, '.')[-1] END AS exchange
FROM matches
