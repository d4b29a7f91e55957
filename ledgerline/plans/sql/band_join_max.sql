-- Largest levy percentage among all bands containing each distinct movement's total, or 0.
SELECT m.card_no, m.txn_no, m.total_amount,
       coalesce((SELECT max(levy_pct) FROM levy_band b WHERE m.total_amount BETWEEN b.band_low AND b.band_high),
                CAST(0 AS DECIMAL(9, 4))) AS levy_pct
FROM (SELECT DISTINCT card_no, txn_no, total_amount FROM card_txn WHERE total_amount IS NOT NULL) m
