WITH
--@ close_sums
done AS (SELECT 1)
SELECT
    (SELECT min(date) FROM close_sums) AS earliest_date,
    (SELECT value FROM close_sums WHERE date = (SELECT min(date) FROM close_sums)) AS earliest_value,
    (SELECT max(date) FROM close_sums) AS latest_date,
    (SELECT value FROM close_sums WHERE date = (SELECT max(date) FROM close_sums)) AS latest_value
