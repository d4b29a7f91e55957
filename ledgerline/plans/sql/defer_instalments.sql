-- New instalments for each accepted deferral request.
WITH chk0 AS (
  SELECT r.request_id, r.client_no, r.loan_no, r.n_instalments,
         EXISTS (SELECT 1 FROM deferral_request r2
                 WHERE r2.loan_no = r.loan_no AND r2.request_id < r.request_id) AS dup,
         l.loan_no IS NOT NULL AS found,
         CASE WHEN upper(p.name) LIKE '%HIPOTEC%' THEN 'mortgage'
              WHEN upper(p.name) LIKE '%CONSUM%' THEN 'consumer'
              WHEN upper(p.name) LIKE '%AUTOMOT%' THEN 'vehicle' END AS cls,
         EXISTS (SELECT 1 FROM loan_instalment i WHERE i.loan_no = r.loan_no) AS has_inst
  FROM deferral_request r
  LEFT JOIN loan l ON l.loan_no = r.loan_no AND l.client_no = r.client_no
  LEFT JOIN loan_product p ON p.product_id = l.product_id
), chk AS (
  SELECT *,
         CASE WHEN dup THEN 'duplicate'
              WHEN NOT found THEN 'not_found'
              WHEN cls IS NULL THEN 'unknown_product'
              WHEN NOT ((cls = 'mortgage' AND n_instalments IN (1, 2))
                        OR (cls IN ('consumer', 'vehicle') AND n_instalments = 1)) THEN 'bad_count'
              WHEN NOT has_inst THEN 'no_instalments' END AS reason,
         CASE WHEN cls = 'mortgage' AND n_instalments = 1 THEN 0
              WHEN cls = 'mortgage' AND n_instalments = 2 THEN 0.005
              WHEN cls = 'consumer' THEN 0.01
              WHEN cls = 'vehicle' THEN 0.02 END AS rate
  FROM chk0
), lr AS (
  SELECT DISTINCT i.* FROM loan_instalment i
  JOIN (SELECT loan_no, max(instalment_no) AS last_no FROM loan_instalment GROUP BY loan_no) m
    ON m.loan_no = i.loan_no AND m.last_no = i.instalment_no
), new_rows AS (
  SELECT a.request_id, a.loan_no, lr.instalment_no + g.i AS instalment_no,
         CAST(CASE WHEN CAST(lr.due_on AS DATE) = last_day(CAST(lr.due_on AS DATE))
                   THEN last_day(CAST(CAST(lr.due_on AS DATE) + to_months(g.i) AS DATE))
                   ELSE CAST(CAST(lr.due_on AS DATE) + to_months(g.i) AS DATE) END AS TIMESTAMP) AS due_on,
         CAST(round(CAST(lr.amount AS DECIMAL(20, 0)) * (1 + CAST(a.rate AS DECIMAL(9, 4))), 0) AS BIGINT) AS amount,
         CAST(NULL AS TIMESTAMP) AS paid_on, CAST(NULL AS BIGINT) AS paid_amount,
         CAST(NULL AS BIGINT) AS balance, CAST(NULL AS BIGINT) AS payment_method_id
  FROM chk a JOIN lr ON lr.loan_no = a.loan_no
  JOIN (VALUES (1), (2)) g(i) ON g.i <= a.n_instalments
  WHERE a.reason IS NULL
)
SELECT * FROM new_rows
