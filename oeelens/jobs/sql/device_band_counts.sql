SELECT oee_band, count, (row_number() OVER (ORDER BY count DESC, oee_band ASC))::INTEGER AS pos
FROM (SELECT oee_band, count(*)::BIGINT AS count FROM kpis WHERE level = 'device' GROUP BY oee_band)
