-- Time, logger, level and message of each distinct run-log line.
WITH l AS (SELECT DISTINCT run_id, line_no, line FROM run_logs),
p AS (
  SELECT run_id, line_no, line,
    regexp_matches(line, '^\d{8} \d{2}:\d{2}:\d{2} - (?s:.*?) -[A-Z]+ - (?s:.*)$') AS m,
    regexp_extract(line, '^(\d{8} \d{2}:\d{2}:\d{2}) - (?s:(.*?)) -([A-Z]+) - (?s:(.*))$', 1) AS t,
    regexp_extract(line, '^(\d{8} \d{2}:\d{2}:\d{2}) - (?s:(.*?)) -([A-Z]+) - (?s:(.*))$', 2) AS lg,
    regexp_extract(line, '^(\d{8} \d{2}:\d{2}:\d{2}) - (?s:(.*?)) -([A-Z]+) - (?s:(.*))$', 3) AS lv,
    regexp_extract(line, '^(\d{8} \d{2}:\d{2}:\d{2}) - (?s:(.*?)) -([A-Z]+) - (?s:(.*))$', 4) AS msg
  FROM l
), q AS (
  SELECT *, coalesce(m AND strpos(lg, ' -') = 0 AND try_strptime(t, '%Y%m%d %H:%M:%S') IS NOT NULL, false) AS ok FROM p
)
SELECT run_id, line_no,
  CASE WHEN ok THEN CAST(try_strptime(t, '%Y%m%d %H:%M:%S') AS TIMESTAMP) END AS logged_at,
  CASE WHEN ok THEN lg END AS logger,
  CASE WHEN ok THEN lv END AS level,
  CASE WHEN ok THEN msg ELSE line END AS message
FROM q
