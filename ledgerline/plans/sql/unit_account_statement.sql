-- What each flat was charged and paid in every month with a charge, and its balance then.
WITH p AS (
  SELECT building_id, unit_no, year(paid_on) * 100 + month(paid_on) AS period, sum(amount) AS paid FROM unit_payment GROUP BY ALL
), c AS (
  SELECT building_id, unit_no, period, fee + coalesce(fine, 0) AS charged FROM unit_charge
)
SELECT c.building_id, c.unit_no, c.period, c.charged,
       CAST(coalesce((SELECT sum(paid) FROM p WHERE p.building_id = c.building_id AND p.unit_no = c.unit_no AND p.period = c.period), 0) AS BIGINT) AS paid,
       CAST((SELECT sum(charged) FROM c d WHERE d.building_id = c.building_id AND d.unit_no = c.unit_no AND d.period <= c.period)
         - coalesce((SELECT sum(paid) FROM p WHERE p.building_id = c.building_id AND p.unit_no = c.unit_no AND p.period <= c.period), 0) AS BIGINT) AS balance
FROM c
