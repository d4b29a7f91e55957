-- Every stored card movement row, repeats included.
SELECT card_no, txn_no, txn_at, txn_kind_id, amount, total_amount FROM card_txn
