-- Client names that hold U+FFFD, each with the intact names of its column that it may have been.
WITH v AS (
  SELECT field, trim(value, ' ') AS value, count(*) AS held
  FROM (SELECT first_name, middle_name, last_name, mother_last_name FROM bank_client)
       UNPIVOT (value FOR field IN (first_name, middle_name, last_name, mother_last_name)) GROUP BY ALL
), d AS (
  SELECT * FROM v WHERE contains(value, chr(65533))
), pairs AS (
  SELECT d.field, d.value AS damaged, i.value AS candidate, i.held, rank() OVER (PARTITION BY d.field, d.value ORDER BY i.held DESC) AS place
  FROM d JOIN v i ON i.field = d.field AND length(i.value) = length(d.value) AND NOT contains(i.value, chr(65533))
   AND len(list_filter(range(1, length(d.value) + 1), lambda p: CASE WHEN d.value[p] = chr(65533) THEN unicode(i.value[p]) < 128
                                                                ELSE d.value[p] <> i.value[p] END)) = 0
)
SELECT d.field, d.value AS damaged, d.held AS clients, count(p.candidate) AS candidates,
       CASE WHEN count(*) FILTER (p.place = 1) = 1 THEN min(p.candidate) FILTER (p.place = 1) END AS restored
FROM d LEFT JOIN pairs p ON p.field = d.field AND p.damaged = d.value GROUP BY d.field, d.value, d.held
