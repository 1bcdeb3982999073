SELECT date, tester_id, device, avg_test_time_sec, units_tested, units_out, planned_prod_min,
       unplanned_downtime_min, loaded_at,
       (avg_test_time_sec IS NULL OR units_tested IS NULL OR units_out IS NULL
        OR planned_prod_min IS NULL OR unplanned_downtime_min IS NULL) AS missing_flag
FROM filled
