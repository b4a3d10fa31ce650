-- Stamped extract files whose header differs from their table's most frequent header.
WITH f AS (
  SELECT file_path,
    regexp_extract(file_path, '([^/]*)(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})\.csv$', 1) AS table_name,
    try_strptime(regexp_extract(file_path, '([^/]*)(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})\.csv$', 2), '%Y-%m-%d-%H-%M-%S') AS st,
    regexp_replace(split_part(content, chr(10), 1), '\r$', '') AS header
  FROM extract_files
  WHERE regexp_matches(file_path, '/csv/[^/]*\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}\.csv$')
), g AS (
  SELECT table_name, header, count(*) AS n FROM f WHERE st IS NOT NULL GROUP BY ALL
), u AS (
  SELECT table_name, header AS usual_header FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n DESC, header) AS r FROM g) WHERE r = 1
)
SELECT f.file_path, f.table_name, f.header, u.usual_header
FROM f JOIN u USING (table_name) WHERE f.st IS NOT NULL AND f.header <> u.usual_header
