-- Distinct movements whose non-null total lies in no levy band.
SELECT DISTINCT card_no, txn_no, total_amount FROM card_txn t
WHERE total_amount IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM levy_band b WHERE t.total_amount BETWEEN b.band_low AND b.band_high)
