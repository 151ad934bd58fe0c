"""Table-level operators over event records."""
