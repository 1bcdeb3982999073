SELECT date, tester_id, device, avg_test_time_sec, units_tested, units_out, planned_prod_min,
       unplanned_downtime_min, loaded_at
FROM tester_oee_daily
