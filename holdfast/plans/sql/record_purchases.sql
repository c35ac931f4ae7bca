WITH
--@ entries
done AS (SELECT 1)
SELECT * FROM ledger
