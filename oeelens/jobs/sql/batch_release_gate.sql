SELECT count(*) FILTER (WHERE status = 'FAIL') = 0 AS released,
       coalesce(list(dataset ORDER BY CASE dataset WHEN 'oee' THEN 1 WHEN 'devices' THEN 2 ELSE 3 END)
                FILTER (WHERE status = 'FAIL'), []::VARCHAR[]) AS failed_datasets
FROM statuses
