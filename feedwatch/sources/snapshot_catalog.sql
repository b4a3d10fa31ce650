-- Desk, dated folder, table name and stamp of every extract file.
WITH p AS (
  SELECT *, regexp_extract(file_path, '^(.*)/([^/]+)/([^/]+)/csv/([^/]+)$', 2) AS desk0,
         regexp_extract(file_path, '^(.*)/([^/]+)/([^/]+)/csv/([^/]+)$', 3) AS folder0,
         regexp_extract(file_path, '^(.*)/([^/]+)/([^/]+)/csv/([^/]+)$', 4) AS name0,
         regexp_matches(file_path, '^(.*)/([^/]+)/([^/]+)/csv/([^/]+)$') AS ok
  FROM extract_files
), d AS (
  SELECT *, CAST(try_strptime(regexp_extract(folder0, '^(.*?)(\d{4}-\d{2}-\d{2})$', 2), '%Y-%m-%d') AS DATE) AS fd,
         CAST(try_strptime(regexp_extract(name0, '^(.*)(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})\.csv$', 2), '%Y-%m-%d-%H-%M-%S') AS TIMESTAMP) AS st
  FROM p
)
SELECT file_path,
  CASE WHEN ok THEN desk0 END AS desk,
  CASE WHEN ok THEN folder0 END AS folder,
  CASE WHEN ok THEN fd END AS folder_date,
  CASE WHEN ok AND fd IS NOT NULL THEN regexp_extract(folder0, '^(.*?)(\d{4}-\d{2}-\d{2})$', 1) END AS prefix,
  CASE WHEN ok AND st IS NOT NULL THEN regexp_extract(name0, '^(.*)(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})\.csv$', 1) END AS table_name,
  CASE WHEN ok THEN st END AS stamp,
  modified_at, size_bytes
FROM d
