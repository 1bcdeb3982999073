-- What each month's load inserts and replaces per date: a key is inserted by the first load that holds it.
WITH loads AS (
    SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month, date, tester_id, device FROM tester_oee_daily
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY date, tester_id, device ORDER BY load_month) AS nth FROM loads
),
changed AS (
    SELECT load_month, date, count(*) FILTER (nth = 1) AS inserted, count(*) FILTER (nth > 1) AS replaced
    FROM numbered GROUP BY load_month, date
)
SELECT load_month, date, inserted, replaced,
       sum(inserted) OVER (PARTITION BY date ORDER BY load_month)::BIGINT AS rows_after
FROM changed
