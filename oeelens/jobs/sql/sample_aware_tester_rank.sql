SELECT key AS tester_id, avg_oee, oee_samples,
       (rank() OVER (ORDER BY avg_oee DESC))::BIGINT AS oee_rank
FROM kpis WHERE level = 'tester' AND oee_samples >= 30
