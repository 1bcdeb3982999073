, pair AS (
    SELECT device, tester_id, (sum(floor(performance * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(performance)::DOUBLE) / 1000000000000.0 AS perf
    FROM eligible GROUP BY device, tester_id
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY perf ASC, tester_id ASC) AS r FROM pair
)
SELECT device, count(*)::BIGINT AS testers, min(perf) AS min_perf, max(perf) AS max_perf,
       max(perf) - min(perf) AS spread, min(tester_id) FILTER (WHERE r = 1) AS worst_tester
FROM ordered GROUP BY device
