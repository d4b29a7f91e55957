-- User names (as of 2026-01-15 10:00) that more than one employee would get.
WITH e AS (
  SELECT emp_id, first_name, base_salary, run_check, m.name AS status, hired_on, TIMESTAMP '2026-01-15 10:00:00' AS now
  FROM employee JOIN marital_status m USING (marital_status_id)
), y AS (
  SELECT *, greatest(year(now) - year(hired_on) - CASE WHEN hired_on + to_years(CAST(year(now) - year(hired_on) AS INTEGER)) > now THEN 1 ELSE 0 END, 0) AS years FROM e
)
SELECT lower(substr(status, 1, 1)) || substr(upper(first_name), 1, 3) || length(first_name) || '*' || (base_salary % 10) || run_check
         || years || CASE WHEN years < 10 THEN 'X' ELSE '' END AS user_name,
       count(*) AS employees, min(emp_id) AS first_emp_id
FROM y GROUP BY user_name HAVING count(*) > 1
