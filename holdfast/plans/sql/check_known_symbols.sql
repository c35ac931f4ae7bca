SELECT t.symbol, EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = t.symbol) AS known, count(*) AS lots
FROM trades t GROUP BY t.symbol
