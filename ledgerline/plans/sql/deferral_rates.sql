-- Deferral class and rate per loan product and instalment count.
WITH p AS (
  SELECT product_id, CASE WHEN upper(name) LIKE '%HIPOTEC%' THEN 'mortgage'
                          WHEN upper(name) LIKE '%CONSUM%' THEN 'consumer'
                          WHEN upper(name) LIKE '%AUTOMOT%' THEN 'vehicle' END AS cls
  FROM loan_product
)
SELECT product_id, CAST(n AS INTEGER) AS n, cls AS class,
       CAST(CASE WHEN cls = 'mortgage' AND n = 1 THEN 0
                 WHEN cls = 'mortgage' AND n = 2 THEN 0.005
                 WHEN cls = 'consumer' AND n = 1 THEN 0.01
                 WHEN cls = 'vehicle' AND n = 1 THEN 0.02 END AS DECIMAL(9, 4)) AS rate
FROM p, (VALUES (1), (2)) t(n)
