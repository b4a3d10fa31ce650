-- Distinct error texts per run: lines with ERREUR or ERROR, from character 28 on.
SELECT DISTINCT run_id, substr(line, 28) AS digest
FROM run_logs WHERE contains(line, 'ERREUR') OR contains(line, 'ERROR')
