SELECT file_name, arrived_at, line_no,
       p_avg_test_time_sec AS avg_test_time_sec,
       CASE WHEN regexp_full_match(c_units_tested, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(c_units_tested AS DOUBLE)) THEN TRY_CAST(c_units_tested AS DOUBLE) END AS units_tested,
       CASE WHEN regexp_full_match(c_units_out, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(c_units_out AS DOUBLE)) THEN TRY_CAST(c_units_out AS DOUBLE) END AS units_out,
       p_planned_prod_min AS planned_prod_min,
       p_unplanned_downtime_min AS unplanned_downtime_min
FROM parsed
