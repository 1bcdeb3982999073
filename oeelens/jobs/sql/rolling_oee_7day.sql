, daily AS (
    SELECT tester_id, date, sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0)) AS s, count(oee) AS n
    FROM eligible GROUP BY tester_id, date
),
win AS (
    SELECT d.tester_id, d.date, sum(p.s) AS s, sum(p.n) AS n
    FROM daily d JOIN daily p ON p.tester_id = d.tester_id AND p.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
    GROUP BY d.tester_id, d.date
)
SELECT tester_id, date, (s::DOUBLE / n::DOUBLE) / 1000000000000.0 AS avg_oee_7d, n::BIGINT AS rows_7d FROM win
