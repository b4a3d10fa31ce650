-- ERROR or SUCCESS per run, with the text of its first error from 'ERROR:' on.
SELECT run_id,
  CASE WHEN bool_or(contains(line, 'ERROR:')) THEN 'ERROR' ELSE 'SUCCESS' END AS status,
  arg_min(substr(line, strpos(line, 'ERROR:')), line_no) FILTER (WHERE contains(line, 'ERROR:')) AS detail
FROM run_logs GROUP BY run_id
