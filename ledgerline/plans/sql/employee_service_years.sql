-- Completed years of service (at least 0) and of age on 2026-01-15 10:00.
SELECT emp_id,
       CAST(greatest((year(TIMESTAMP '2026-01-15 10:00:00') - year(hired_on) - CASE WHEN TIMESTAMP '2026-01-15 10:00:00' < (CAST((CASE WHEN CAST(hired_on AS DATE) = last_day(CAST(hired_on AS DATE)) THEN last_day(make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(hired_on), 1)) ELSE make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(hired_on), least(day(hired_on), day(last_day(make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(hired_on), 1))))) END) AS TIMESTAMP) + (hired_on - date_trunc('day', hired_on))) THEN 1 ELSE 0 END), 0) AS INTEGER) AS service_years,
       CAST((year(TIMESTAMP '2026-01-15 10:00:00') - year(born_on) - CASE WHEN TIMESTAMP '2026-01-15 10:00:00' < (CAST((CASE WHEN CAST(born_on AS DATE) = last_day(CAST(born_on AS DATE)) THEN last_day(make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(born_on), 1)) ELSE make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(born_on), least(day(born_on), day(last_day(make_date(year(TIMESTAMP '2026-01-15 10:00:00'), month(born_on), 1))))) END) AS TIMESTAMP) + (born_on - date_trunc('day', born_on))) THEN 1 ELSE 0 END) AS INTEGER) AS age_years
FROM employee
