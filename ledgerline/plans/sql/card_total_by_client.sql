-- 2024 card spend and movement count per holder of registered cards.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, amount FROM card_txn
  WHERE txn_at >= TIMESTAMP '2024-01-01' AND txn_at < TIMESTAMP '2025-01-01'
)
SELECT c.run, CAST(SUM(m.amount) AS BIGINT) AS year_total, count(*) AS movements
FROM m JOIN credit_card c ON c.card_no = m.card_no
WHERE c.run IN (SELECT run FROM bank_client)
GROUP BY c.run
