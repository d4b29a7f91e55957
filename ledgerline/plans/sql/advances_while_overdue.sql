-- Cash advances of 2025 that clients took while behind on a loan, with what they owed at that moment.
WITH a AS (
  SELECT DISTINCT m.card_no, m.txn_no, b.client_no, m.txn_at, m.total_amount
  FROM card_txn m JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id
  JOIN credit_card c ON c.card_no = m.card_no JOIN bank_client b ON b.run = c.run
  WHERE m.txn_at >= TIMESTAMP '2025-01-01' AND m.txn_at < TIMESTAMP '2026-01-01' AND upper(k.name) LIKE '%AVANCE%'
)
SELECT a.card_no, a.txn_no, a.client_no, a.txn_at, a.total_amount, count(*) AS overdue,
       CAST(sum(i.amount) AS BIGINT) AS owed, CAST(max(CAST(a.txn_at AS DATE) - CAST(i.due_on AS DATE)) AS INTEGER) AS days_late
FROM a JOIN loan l ON l.client_no = a.client_no JOIN loan_instalment i ON i.loan_no = l.loan_no
WHERE CAST(i.due_on AS DATE) < CAST(a.txn_at AS DATE) AND (i.paid_on IS NULL OR i.paid_on > a.txn_at)
GROUP BY ALL
