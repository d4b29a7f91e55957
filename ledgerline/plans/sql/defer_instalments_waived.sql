-- Last instalments waived for accepted requests of clients with several 2025 loans (as_of 2026-01-05).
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
), rep AS (
  SELECT client_no FROM loan
  WHERE applied_at >= TIMESTAMP '2025-01-01' AND applied_at < TIMESTAMP '2026-01-01'
  GROUP BY client_no HAVING count(DISTINCT loan_no) > 1
), waived AS (
  SELECT lr.loan_no, lr.instalment_no, lr.due_on, lr.amount, lr.due_on AS paid_on, lr.amount AS paid_amount,
         lr.balance, lr.payment_method_id
  FROM chk JOIN lr ON lr.loan_no = chk.loan_no
  WHERE chk.reason IS NULL AND chk.client_no IN (SELECT client_no FROM rep)
)
SELECT * FROM waived
