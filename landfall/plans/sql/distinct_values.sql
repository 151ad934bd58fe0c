SELECT DISTINCT event_id FROM records
