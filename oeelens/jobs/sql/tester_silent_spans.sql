-- Every date of every registered tester, less those with a fact row; neighbours that are left form a span.
WITH bounds AS (
    SELECT min(date) AS first_date, max(date) AS last_date FROM tester_oee_daily
),
silent AS (
    SELECT r.tester_id, r.site, d.date, b.last_date,
           d.date - row_number() OVER (PARTITION BY r.tester_id ORDER BY d.date)::INTEGER AS run
    FROM tester_registry r, bounds b,
         (SELECT unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date FROM bounds) d
    WHERE d.date >= r.commissioned_on
      AND NOT EXISTS (SELECT 1 FROM tester_oee_daily f WHERE f.tester_id = r.tester_id AND f.date = d.date)
)
SELECT tester_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days, any_value(site) AS site,
       max(date) = any_value(last_date) AS still_silent
FROM silent GROUP BY tester_id, run
