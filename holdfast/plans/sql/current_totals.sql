WITH
--@ totals
done AS (SELECT 1)
SELECT * FROM totals
