-- What each building charged for May 2025 and what was paid of it.
SELECT c.building_id, (SELECT name FROM building b WHERE b.building_id = c.building_id) AS building_name, count(*) AS units,
       CAST(sum(fee) AS BIGINT) AS charged,
       CAST(coalesce(sum((SELECT sum(amount) FROM unit_payment p
                          WHERE p.building_id = c.building_id AND p.unit_no = c.unit_no AND p.period = c.period)), 0) AS BIGINT) AS paid,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM unit_payment p
                                    WHERE p.building_id = c.building_id AND p.unit_no = c.unit_no AND p.period = c.period)) AS unpaid_units
FROM unit_charge c WHERE period = 202505 GROUP BY c.building_id
