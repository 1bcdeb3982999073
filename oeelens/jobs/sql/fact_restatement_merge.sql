SELECT date, tester_id, device, avg_test_time_sec, units_tested, units_out, planned_prod_min,
       unplanned_downtime_min, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY date, tester_id, device
        ORDER BY loaded_at DESC NULLS LAST, units_tested DESC NULLS LAST, units_out DESC NULLS LAST,
                 planned_prod_min DESC NULLS LAST, unplanned_downtime_min DESC NULLS LAST,
                 avg_test_time_sec DESC NULLS LAST) AS r
    FROM tester_oee_daily
) WHERE r = 1
