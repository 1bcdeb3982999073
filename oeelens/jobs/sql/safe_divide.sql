SELECT *,
       CASE WHEN units_tested > 0 THEN units_out::DOUBLE / units_tested::DOUBLE END AS out_ratio,
       CASE WHEN planned_prod_min > 0 THEN unplanned_downtime_min / planned_prod_min END AS down_ratio
FROM tester_oee_daily
