-- Accounts for employee ids 100 to 320 step 10 (as_of 2026-01-15 10:00), empty if any id is incomplete.
WITH e AS (
  SELECT e.*, m.name AS status_name, e.last_name AS ln,
         translate(upper(trim(m.name)), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS fs,
         CAST(greatest((year(TIMESTAMP '2026-01-15 10:00:00') - year(hired_on) - CASE WHEN TIMESTAMP '2026-01-15 10:00:00' < (CAST((CASE WHEN CAST(hired_on AS DATE) = last_day(CAST(hired_on AS DATE)) THEN last_day(make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(hired_on), 1)) ELSE make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(hired_on), least(day(hired_on), day(last_day(make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(hired_on), 1))))) END) AS TIMESTAMP) + (hired_on - date_trunc('day', hired_on))) THEN 1 ELSE 0 END), 0) AS INTEGER) AS years
  FROM employee e JOIN marital_status m ON m.marital_status_id = e.marital_status_id
  WHERE e.emp_id BETWEEN 100 AND 320 AND (e.emp_id - 100) % 10 = 0
), ok AS (
  SELECT count(DISTINCT emp_id) = 23 AS pass FROM e
)
SELECT emp_id, run, run_check,
       concat_ws(' ', trim(first_name), coalesce(trim(middle_name), ''), trim(last_name),
                 coalesce(trim(mother_last_name), '')) AS employee_name,
       lower(substr(status_name, 1, 1)) || substr(upper(first_name), 1, 3) || CAST(length(first_name) AS VARCHAR)
         || '*' || CAST(base_salary % 10 AS VARCHAR) || run_check || CAST(years AS VARCHAR)
         || CASE WHEN years < 10 THEN 'X' ELSE '' END AS user_name,
       substr(CAST(run AS VARCHAR), 3, 1) || CAST(year(born_on) + 2 AS VARCHAR)
         || lpad(CAST((base_salary - 1) % 1000 AS VARCHAR), 3, '0')
         || lower(CASE WHEN fs LIKE '%CASAD%' OR (fs LIKE '%ACUERDO%' AND fs LIKE '%UNION%') THEN substr(ln, 1, 2)
                  WHEN fs LIKE '%DIVOR%' OR fs LIKE '%SOLTER%' THEN substr(ln, 1, 1) || (CASE WHEN length(ln) >= 1 THEN substr(ln, length(ln) - 0, 1) ELSE '' END)
                  WHEN fs LIKE '%VIUD%' THEN (CASE WHEN length(ln) >= 3 THEN substr(ln, length(ln) - 2, 1) ELSE '' END) || (CASE WHEN length(ln) >= 2 THEN substr(ln, length(ln) - 1, 1) ELSE '' END)
                  WHEN fs LIKE '%SEPAR%' THEN (CASE WHEN length(ln) >= 2 THEN substr(ln, length(ln) - 1, 1) ELSE '' END) || (CASE WHEN length(ln) >= 1 THEN substr(ln, length(ln) - 0, 1) ELSE '' END)
                  ELSE substr(ln, 1, 2) END)
         || CAST(emp_id AS VARCHAR) || '012026' AS user_code
FROM e, ok WHERE ok.pass
