-- The last 20 lines of each run and its number of lines.
WITH l AS (SELECT DISTINCT run_id, line_no, line FROM run_logs),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS rn,
             count(*) OVER (PARTITION BY run_id) AS n_lines FROM l)
SELECT run_id, line_no, line, n_lines FROM r WHERE rn <= 20
