-- Publishing the instrument master into an empty catalog gives its first version.
SELECT 'instrument_master_v001' AS table_name, count(*) AS n_rows FROM instruments
