WITH
--@ entries
done AS (SELECT 1)
SELECT entry_id, reject_reason FROM judged
