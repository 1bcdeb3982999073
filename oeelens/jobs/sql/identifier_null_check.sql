SELECT dataset, column_name, null_count FROM fatal
