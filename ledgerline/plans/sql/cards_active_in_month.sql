-- Every registered card flagged by activity in June 2025.
SELECT c.card_no, EXISTS (SELECT 1 FROM card_txn t WHERE t.card_no = c.card_no
              AND t.txn_at >= TIMESTAMP '2025-06-01' AND t.txn_at < TIMESTAMP '2025-07-01') AS active
FROM credit_card c
