SELECT date,
       count(*) FILTER (WHERE loaded_at > date::TIMESTAMP + INTERVAL 3 DAY)::BIGINT AS late_rows,
       count(*)::BIGINT AS rows,
       max(date_diff('day', date, loaded_at::DATE)) FILTER (WHERE loaded_at > date::TIMESTAMP + INTERVAL 3 DAY)::INTEGER AS max_delay_days
FROM tester_oee_daily GROUP BY date
HAVING count(*) FILTER (WHERE loaded_at > date::TIMESTAMP + INTERVAL 3 DAY) > 0
