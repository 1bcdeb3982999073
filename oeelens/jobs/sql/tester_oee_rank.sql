SELECT key AS tester_id, avg_oee, oee_rank FROM kpis WHERE level = 'tester'
