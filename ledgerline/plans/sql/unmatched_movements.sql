-- Movements that reach no registered card, holder or kind, with the first reason.
SELECT DISTINCT m.card_no, m.txn_no, m.txn_at, m.txn_kind_id, m.total_amount,
       CASE WHEN m.card_no NOT IN (SELECT card_no FROM credit_card) THEN 'unknown_card'
            WHEN m.card_no NOT IN (SELECT card_no FROM credit_card WHERE run IN (SELECT run FROM bank_client)) THEN 'unknown_holder'
            ELSE 'unknown_kind' END AS reason
FROM card_txn m
WHERE NOT EXISTS (SELECT 1 FROM credit_card c JOIN bank_client b ON b.run = c.run
                  JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id WHERE c.card_no = m.card_no)
