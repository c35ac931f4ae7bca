WITH
--@ facts
done AS (SELECT 1)
SELECT symbol, date, value_single_io FROM valued
