SELECT *,
       CASE WHEN planned_prod_min > 0 THEN (planned_prod_min - unplanned_downtime_min) / planned_prod_min END AS availability
FROM tester_oee_daily
