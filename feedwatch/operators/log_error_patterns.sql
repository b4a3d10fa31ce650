-- Error messages that differ only in values, with their number and first occurrence.
WITH lines AS (
  SELECT DISTINCT run_id, line_no, line,
         regexp_matches(line, '^\d{8} \d{2}:\d{2}:\d{2} - (.*?) -[A-Z]+ - ', 's') AS matched
  FROM run_logs WHERE contains(line, 'ERREUR') OR contains(line, 'ERROR')
), parsed AS (
  SELECT run_id, CASE WHEN matched THEN try_strptime(line[:17], '%Y%m%d %H:%M:%S') END AS logged_at,
         CASE WHEN matched AND try_strptime(line[:17], '%Y%m%d %H:%M:%S') IS NOT NULL
              THEN regexp_replace(line, '^\d{8} \d{2}:\d{2}:\d{2} - .*? -[A-Z]+ - ', '', 's') ELSE line END AS message
  FROM lines
), formed AS (
  SELECT run_id, logged_at, list_transform(list_filter(regexp_split_to_array(message, '[ \t\r\n]+'), lambda w: w <> ''),
                                           lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '<*>' ELSE w END) AS form
  FROM parsed
), places AS (
  SELECT form, i, list_concat(form[:i - 1], [NULL], form[i + 1:]) AS others
  FROM (SELECT DISTINCT form FROM formed), unnest(range(1, len(form) + 1)) t(i)
), open AS (
  SELECT form, list(i) AS open FROM (SELECT form, i, count(*) OVER (PARTITION BY i, others) AS n FROM places) WHERE n >= 5 GROUP BY form
), patterns AS (
  SELECT run_id, logged_at, coalesce(array_to_string(list_transform(f.form, lambda w, i: CASE WHEN list_contains(open, i) THEN '<*>' ELSE w END), ' '), '') AS pattern
  FROM formed f LEFT JOIN open o ON o.form = f.form
)
SELECT pattern, count(*) AS n_lines, count(DISTINCT run_id) AS n_runs, min(logged_at) AS first_seen,
       coalesce(min(run_id) FILTER (logged_at = first), min(run_id)) AS first_run_id
FROM (SELECT *, min(logged_at) OVER (PARTITION BY pattern) AS first FROM patterns)
GROUP BY pattern
