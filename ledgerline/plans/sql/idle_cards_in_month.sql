-- Registered cards used in May 2025 but not in June 2025.
SELECT c.card_no, c.run FROM credit_card c
WHERE EXISTS (SELECT 1 FROM card_txn t WHERE t.card_no = c.card_no
              AND t.txn_at >= TIMESTAMP '2025-05-01' AND t.txn_at < TIMESTAMP '2025-06-01')
  AND NOT EXISTS (SELECT 1 FROM card_txn t WHERE t.card_no = c.card_no
              AND t.txn_at >= TIMESTAMP '2025-06-01' AND t.txn_at < TIMESTAMP '2025-07-01')
