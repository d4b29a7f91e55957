-- Employees with ids 100 to 320 on a step of 10.
SELECT emp_id, run, run_check FROM employee WHERE emp_id BETWEEN 100 AND 320 AND (emp_id - 100) % 10 = 0
