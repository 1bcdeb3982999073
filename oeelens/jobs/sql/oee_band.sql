SELECT key AS tester_id, avg_oee_pct, oee_band FROM kpis WHERE level = 'tester'
