SELECT seq, event, event_norm IS NULL OR event_norm = '' AS fails FROM derived
