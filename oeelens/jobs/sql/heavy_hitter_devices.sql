SELECT device, count(*)::DOUBLE / (SELECT count(*) FROM tester_oee_daily)::DOUBLE AS share
FROM tester_oee_daily GROUP BY device
HAVING count(*)::DOUBLE / (SELECT count(*) FROM tester_oee_daily)::DOUBLE >= 0.01
