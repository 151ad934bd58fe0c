SELECT seq, event, event_norm FROM derived
