SELECT file_name, arrived_at, line_no, p_date AS date FROM parsed
