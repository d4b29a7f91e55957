-- Every client with its 2024 card spend, 0 when none.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, amount FROM card_txn
  WHERE txn_at >= TIMESTAMP '2024-01-01' AND txn_at < TIMESTAMP '2025-01-01'
), t AS (
  SELECT c.run, SUM(m.amount) AS year_total FROM m JOIN credit_card c ON c.card_no = m.card_no GROUP BY c.run
)
SELECT b.client_no, b.run, CAST(coalesce(t.year_total, 0) AS BIGINT) AS year_total
FROM bank_client b LEFT JOIN t ON t.run = b.run
