SELECT *, CASE WHEN units_tested > 0 THEN units_out::DOUBLE / units_tested::DOUBLE END AS "yield"
FROM tester_oee_daily
