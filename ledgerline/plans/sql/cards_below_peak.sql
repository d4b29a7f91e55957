-- Registered cards with fewer distinct 2024 movements than the busiest card.
WITH n AS (
  SELECT c.card_no, count(DISTINCT t.txn_no) AS movements
  FROM credit_card c
  LEFT JOIN card_txn t ON t.card_no = c.card_no
       AND t.txn_at >= TIMESTAMP '2024-01-01' AND t.txn_at < TIMESTAMP '2025-01-01'
  GROUP BY c.card_no
)
SELECT card_no, movements FROM n WHERE movements < (SELECT max(movements) FROM n)
