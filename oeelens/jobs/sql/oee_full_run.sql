SELECT * FROM kpis WHERE NOT EXISTS (SELECT 1 FROM statuses WHERE status = 'FAIL')
