SELECT seq, event_norm, coalesce(event_norm NOT IN ('view', 'purchase', 'refund'), true) AS fails FROM derived
