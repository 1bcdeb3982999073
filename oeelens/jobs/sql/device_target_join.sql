SELECT f.date, f.tester_id, f.device, f.avg_test_time_sec, f.units_tested, f.units_out, f.planned_prod_min,
       f.unplanned_downtime_min, f.loaded_at, d.test_time_sec_target
FROM tester_oee_daily f LEFT JOIN device_targets d ON f.device = d.device
