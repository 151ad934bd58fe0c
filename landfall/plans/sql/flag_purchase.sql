SELECT seq, event, coalesce(event_norm = 'purchase', false) AS is_purchase FROM derived
