-- Flats in arrears in every month of 2025, fined in units of 29,509 pesos.
WITH c AS (
  SELECT *, CASE WHEN period % 100 = 1 THEN period - 89 ELSE period - 1 END AS p1,
         CASE WHEN period % 100 <= 2 THEN period - 90 ELSE period - 2 END AS p2
  FROM unit_charge WHERE period BETWEEN 202501 AND 202512
), m AS (
  SELECT c.*, CAST(CASE WHEN EXISTS (SELECT 1 FROM unit_payment p WHERE p.building_id = c.building_id AND p.unit_no = c.unit_no
                                     AND p.period = c.p2) THEN 1 ELSE 2 END AS INTEGER) AS missed
  FROM c WHERE NOT EXISTS (SELECT 1 FROM unit_payment p WHERE p.building_id = c.building_id AND p.unit_no = c.unit_no AND p.period = c.p1)
)
SELECT period, building_id, unit_no, missed, CAST(missed * 29509 AS BIGINT) AS fine,
       'Se realizara el corte del combustible y agua' || CASE WHEN missed = 2 THEN ' a contar del ' || strftime(pay_by, '%d/%m/%Y') ELSE '' END AS notice
FROM m
