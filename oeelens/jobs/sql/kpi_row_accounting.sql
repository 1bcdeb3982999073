SELECT (SELECT count(*) FROM tester_oee_daily)::BIGINT AS fact_rows,
       count(*)::BIGINT AS joined_rows,
       count(*) FILTER (WHERE quality_flag = 'OK')::BIGINT AS ok_rows,
       count(*) FILTER (WHERE quality_flag = 'MISSING_DATA')::BIGINT AS missing_rows,
       count(*) FILTER (WHERE quality_flag = 'BAD_DATA')::BIGINT AS bad_rows,
       (SELECT count(*) FROM eligible)::BIGINT AS eligible_rows,
       count(*) FILTER (WHERE quality_flag = 'OK' AND test_time_sec_target IS NULL)::BIGINT AS no_target_rows
FROM joined
