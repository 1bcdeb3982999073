-- Per site and week: testers by downtime, running totals in rank order (ties by tester id).
, tester_week AS (
    SELECT date_trunc('week', date)::DATE AS week_start, tester_id, count(*)::BIGINT AS rows,
           sum(floor(unplanned_downtime_min * 1000000000000.0 + 0.5)::DECIMAL(38,0)) AS down
    FROM labelled WHERE quality_flag = 'OK'
    GROUP BY 1, 2
), placed AS (
    SELECT r.site, t.*,
           sum(t.down) OVER (PARTITION BY r.site, t.week_start ORDER BY t.down DESC, t.tester_id ASC NULLS LAST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(t.down) OVER (PARTITION BY r.site, t.week_start) AS total,
           rank() OVER (PARTITION BY r.site, t.week_start ORDER BY t.down DESC) AS rnk
    FROM tester_week t LEFT JOIN tester_registry r ON t.tester_id = r.tester_id
)
SELECT site, week_start, tester_id, rows, down::DOUBLE / 1000000000000.0 AS downtime_min,
       rnk::BIGINT AS downtime_rank, cum::DOUBLE / 1000000000000.0 AS cumulative_downtime_min,
       CASE WHEN total > 0 THEN cum::DOUBLE / total::DOUBLE END AS cumulative_share,
       (total > 0 AND (cum - down) < total * 0.8) AS vital_few
FROM placed
