SELECT loaded_at::DATE AS load_day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE quality_flag = 'OK')::BIGINT AS ok_rows,
       count(*) FILTER (WHERE quality_flag = 'MISSING_DATA')::BIGINT AS missing_rows,
       count(*) FILTER (WHERE quality_flag = 'BAD_DATA')::BIGINT AS bad_rows
FROM stream_labelled GROUP BY loaded_at::DATE
