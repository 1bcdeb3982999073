SELECT f.date, f.tester_id, f.device, f.avg_test_time_sec, f.units_tested, f.units_out, f.planned_prod_min,
       f.unplanned_downtime_min, f.loaded_at, d.test_time_sec_target,
       CASE WHEN f.avg_test_time_sec > 0 THEN
            CASE WHEN d.test_time_sec_target / f.avg_test_time_sec < 0 THEN 0.0
                 WHEN d.test_time_sec_target / f.avg_test_time_sec > 1.2e0 THEN 1.2e0
                 ELSE d.test_time_sec_target / f.avg_test_time_sec END
       END AS performance
FROM filled f LEFT JOIN device_targets d ON f.device = d.device
