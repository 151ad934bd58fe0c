"""Column expressions used by the operators: pure functions from Column to Column."""
