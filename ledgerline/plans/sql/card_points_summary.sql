-- Monthly points summary for 2024, one row per month with any stored movement.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id, amount
  FROM card_txn
  WHERE txn_at >= TIMESTAMP '2024-01-01' AND txn_at < TIMESTAMP '2025-01-01'
), held AS (
  SELECT m.*, c.run FROM m JOIN credit_card c ON c.card_no = m.card_no
), tot AS (
  SELECT run, SUM(amount) AS year_total FROM held GROUP BY run
), pts AS (
  SELECT date_trunc('month', h.txn_at) AS month,
         CASE WHEN upper(coalesce(k.name, '')) LIKE '%SUPER%' THEN 'super'
              WHEN upper(coalesce(k.name, '')) LIKE '%AVANCE%' THEN 'advance'
              ELSE 'purchase' END AS cat,
         coalesce(h.amount, 0) AS amt,
         CAST(floor(coalesce(h.amount, 0) / 100000.0) AS BIGINT) * (250 +
           CASE WHEN upper(coalesce(ck.name, '')) LIKE '%DUE%'
                  OR upper(coalesce(ck.name, '')) LIKE '%PENSION%'
                  OR upper(coalesce(ck.name, '')) LIKE '%TERCERA%'
                THEN CASE WHEN t.year_total BETWEEN 500000 AND 700000 THEN 300
                          WHEN t.year_total BETWEEN 700001 AND 900000 THEN 550
                          WHEN t.year_total >= 900001 THEN 700
                          ELSE 0 END
                ELSE 0 END) AS points
  FROM held h
  JOIN bank_client b ON b.run = h.run
  JOIN client_kind ck ON ck.client_kind_id = b.client_kind_id
  JOIN txn_kind k ON k.txn_kind_id = h.txn_kind_id
  LEFT JOIN tot t ON t.run = h.run
), months AS (
  SELECT DISTINCT date_trunc('month', txn_at) AS month FROM card_txn
  WHERE txn_at >= TIMESTAMP '2024-01-01' AND txn_at < TIMESTAMP '2025-01-01'
)
SELECT strftime(mo.month, '%m%Y') AS month_year,
       CAST(coalesce(SUM(CASE WHEN cat = 'purchase' THEN amt END), 0) AS BIGINT) AS purchase_amount,
       CAST(coalesce(SUM(CASE WHEN cat = 'purchase' THEN points END), 0) AS BIGINT) AS purchase_points,
       CAST(coalesce(SUM(CASE WHEN cat = 'advance' THEN amt END), 0) AS BIGINT) AS advance_amount,
       CAST(coalesce(SUM(CASE WHEN cat = 'advance' THEN points END), 0) AS BIGINT) AS advance_points,
       CAST(coalesce(SUM(CASE WHEN cat = 'super' THEN amt END), 0) AS BIGINT) AS super_amount,
       CAST(coalesce(SUM(CASE WHEN cat = 'super' THEN points END), 0) AS BIGINT) AS super_points
FROM months mo LEFT JOIN pts p ON p.month = mo.month
GROUP BY mo.month
