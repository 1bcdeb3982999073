WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY date, tester_id, device
                              ORDER BY loaded_at ASC, units_tested DESC NULLS LAST, units_out DESC NULLS LAST,
                                       planned_prod_min DESC NULLS LAST, unplanned_downtime_min DESC NULLS LAST,
                                       avg_test_time_sec DESC NULLS LAST) AS first_pos,
           row_number() OVER (PARTITION BY date, tester_id, device
                              ORDER BY loaded_at DESC, units_tested DESC NULLS LAST, units_out DESC NULLS LAST,
                                       planned_prod_min DESC NULLS LAST, unplanned_downtime_min DESC NULLS LAST,
                                       avg_test_time_sec DESC NULLS LAST) AS last_pos
    FROM tester_oee_daily
)
SELECT date, tester_id, device, count(DISTINCT loaded_at)::BIGINT AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (max(units_out) FILTER (WHERE last_pos = 1) - max(units_out) FILTER (WHERE first_pos = 1))::BIGINT AS units_out_change,
       max(unplanned_downtime_min) FILTER (WHERE last_pos = 1) - max(unplanned_downtime_min) FILTER (WHERE first_pos = 1) AS downtime_change
FROM ranked GROUP BY date, tester_id, device
HAVING count(DISTINCT loaded_at) >= 2
