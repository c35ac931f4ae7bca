--@ dense_prices
pooled_x AS (
    SELECT date, max(close) AS x FROM dense_prices WHERE close IS NOT NULL GROUP BY date
),
pooled_ends AS (SELECT min(date) AS f, max(date) AS l FROM pooled_x),
pooled_starts AS (
    SELECT f, l,
        coalesce((SELECT max(date) FROM pooled_x WHERE date <= CAST(l - INTERVAL 12 MONTH AS DATE)), f) AS p1,
        coalesce((SELECT max(date) FROM pooled_x WHERE date <= CAST(l - INTERVAL 60 MONTH AS DATE)), f) AS p5
    FROM pooled_ends
),
pooled_rates AS (
    SELECT
        CASE WHEN pf > 0 AND n_all > 0 THEN pow(fv / pf, 12.0 / n_all) - 1 END AS cagr_all_time,
        CASE WHEN p1v > 0 AND n1 > 0 THEN pow(fv / p1v, 12.0 / n1) - 1 END AS cagr_1y,
        CASE WHEN p5v > 0 AND n5 > 0 THEN pow(fv / p5v, 12.0 / n5) - 1 END AS cagr_5y
    FROM (
        SELECT
            CAST((SELECT x FROM pooled_x WHERE date = s.f) AS DOUBLE) AS pf,
            CAST((SELECT x FROM pooled_x WHERE date = s.p1) AS DOUBLE) AS p1v,
            CAST((SELECT x FROM pooled_x WHERE date = s.p5) AS DOUBLE) AS p5v,
            CAST((SELECT x FROM pooled_x WHERE date = s.l) AS DOUBLE) AS fv,
            12 * (year(s.l) - year(s.f)) + month(s.l) - month(s.f) AS n_all,
            12 * (year(s.l) - year(s.p1)) + month(s.l) - month(s.p1) AS n1,
            12 * (year(s.l) - year(s.p5)) + month(s.l) - month(s.p5) AS n5
        FROM pooled_starts s
    )
),
pooled_rate AS (SELECT round(cagr_5y * 100, 2) / 100 AS r FROM pooled_rates),
