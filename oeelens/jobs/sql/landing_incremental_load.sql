SELECT t.* FROM typed t SEMI JOIN first_deliveries f ON t.file_name = f.file_name AND t.arrived_at = f.arrived_at
