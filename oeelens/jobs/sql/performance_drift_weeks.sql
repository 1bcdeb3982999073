, weekly AS (
    SELECT tester_id, device, date_trunc('week', date)::DATE AS week_start, (sum(floor(performance * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(performance)::DOUBLE) / 1000000000000.0 AS avg_perf
    FROM eligible GROUP BY tester_id, device, date_trunc('week', date)::DATE
),
based AS (
    SELECT w.tester_id, w.device, w.week_start, w.avg_perf,
           count(p.avg_perf) AS n,
           (sum(floor(p.avg_perf * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(p.avg_perf)::DOUBLE) / 1000000000000.0 AS baseline
    FROM weekly w LEFT JOIN weekly p
      ON p.tester_id = w.tester_id AND p.device = w.device
     AND p.week_start >= w.week_start - INTERVAL 28 DAY AND p.week_start <= w.week_start - INTERVAL 7 DAY
    GROUP BY w.tester_id, w.device, w.week_start, w.avg_perf
)
SELECT tester_id, device, week_start, avg_perf, baseline, 1.0 - avg_perf / baseline AS "drop"
FROM based WHERE n >= 2 AND avg_perf < 0.9e0 * baseline
