-- One row per distinct card movement (copies are identical).
SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id, amount, total_amount FROM card_txn
