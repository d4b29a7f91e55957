-- Expected ids 100, 110, ... up to the largest emp_id with no employee or no status row.
WITH x AS (
  SELECT r.emp_id FROM range(100, (SELECT max(emp_id) FROM employee) + 1, 10) r(emp_id)
)
SELECT x.emp_id, CASE WHEN e.emp_id IS NULL THEN 'no_employee' ELSE 'no_status' END AS reason
FROM x LEFT JOIN employee e ON e.emp_id = x.emp_id
LEFT JOIN marital_status m ON m.marital_status_id = e.marital_status_id
WHERE e.emp_id IS NULL OR m.marital_status_id IS NULL
