-- Points per distinct movement of 2024 (as_of 2025-01-15) for registered cards, holders and kinds.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id, amount
  FROM card_txn
  WHERE txn_at >= TIMESTAMP '2024-01-01' AND txn_at < TIMESTAMP '2025-01-01'
), held AS (
  SELECT m.*, c.run FROM m JOIN credit_card c ON c.card_no = m.card_no
), tot AS (
  SELECT run, SUM(amount) AS year_total FROM held GROUP BY run
)
SELECT h.run, b.run_check, h.card_no, h.txn_no, h.txn_at, k.name AS txn_kind, h.amount,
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
