"""Names of the derived helper columns that operators compute once per row.

Costly expressions (the ISO-8601 parse, event normalization, amount
coercion) are stored in these columns by
:mod:`landfall.operators.derived`, and rules and time functions read them,
so each runs once per row however many outputs use it.
"""

TS_LOCAL = "_ts_local"
TS_OFFSET = "_ts_offset"
TS_FRACTION = "_ts_fraction"
EVENT_NORM = "_event_norm"
AMOUNT_VALUE = "_amount_value"

TIME_COLUMNS = (TS_LOCAL, TS_OFFSET, TS_FRACTION)
EVENT_COLUMNS = (EVENT_NORM, AMOUNT_VALUE)
DERIVED_COLUMNS = TIME_COLUMNS + EVENT_COLUMNS
