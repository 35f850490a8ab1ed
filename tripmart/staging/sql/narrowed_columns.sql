-- All columns, with the measures as 32-bit floats. One that is too large becomes infinite.
COLUMNS(lambda name: NOT regexp_matches(name, ${measure_names})),
coalesce(
    TRY_CAST(COLUMNS(${measure_names}) AS FLOAT),
    (COLUMNS(${measure_names}) * 'Infinity'::DOUBLE)::FLOAT)
