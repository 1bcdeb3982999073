SELECT key AS device, avg_oee, oee_rank FROM kpis WHERE level = 'device'
