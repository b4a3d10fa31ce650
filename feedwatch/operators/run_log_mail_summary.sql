-- Status, first error detail, digest size and line count per run.
SELECT run_id,
  CASE WHEN bool_or(contains(line, 'ERROR:')) THEN 'ERROR' ELSE 'SUCCESS' END AS status,
  arg_min(substr(line, strpos(line, 'ERROR:')), line_no) FILTER (WHERE contains(line, 'ERROR:')) AS detail,
  count(DISTINCT substr(line, 28)) FILTER (WHERE contains(line, 'ERREUR') OR contains(line, 'ERROR')) AS n_digest,
  count(DISTINCT line_no) AS n_lines
FROM run_logs GROUP BY run_id
