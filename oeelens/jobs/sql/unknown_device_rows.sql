SELECT device, count(*)::BIGINT AS rows, count(*) FILTER (WHERE quality_flag = 'OK')::BIGINT AS ok_rows,
       sum(units_tested) FILTER (WHERE quality_flag = 'OK')::BIGINT AS units_tested
FROM labelled l
WHERE NOT EXISTS (SELECT 1 FROM device_targets d WHERE d.device = l.device)
GROUP BY device
