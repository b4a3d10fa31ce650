-- Instrument ids stored more than once in the master and whether their types disagree.
SELECT instrument_id, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT instrument_type) FILTER (WHERE instrument_type IS NOT NULL)), []::INTEGER[]) AS types,
       bool_or(instrument_type IS NULL) AS has_null_type,
       count(DISTINCT instrument_type) >= 2 AS conflicting
FROM instruments
GROUP BY instrument_id
HAVING count(*) > 1
