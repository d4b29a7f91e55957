-- Strict levy for 2025 (as_of 2025-03-31), empty unless counts reconcile and every total has one band.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id, total_amount
  FROM card_txn
  WHERE txn_at >= TIMESTAMP '2025-01-01' AND txn_at < TIMESTAMP '2026-01-01'
), scoped AS (
  SELECT m.*, k.name FROM m JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id
  WHERE upper(coalesce(k.name, '')) LIKE '%AVANCE%' AND upper(coalesce(k.name, '')) NOT LIKE '%COMPRA%'
), d AS (
  SELECT b.run, b.run_check, s.card_no, s.txn_no, s.txn_at, substr(s.name, 1, 40) AS txn_kind,
         s.total_amount,
         (SELECT count(*) FROM levy_band lb WHERE s.total_amount BETWEEN lb.band_low AND lb.band_high) AS nb,
         (SELECT min(levy_pct) FROM levy_band lb WHERE s.total_amount BETWEEN lb.band_low AND lb.band_high) AS pct
  FROM scoped s
  JOIN credit_card c ON c.card_no = s.card_no
  JOIN bank_client b ON b.run = c.run
), ok AS (
  SELECT (SELECT count(*) FROM scoped) = (SELECT count(*) FROM d)
         AND (SELECT count(*) FROM d WHERE total_amount IS NULL OR nb <> 1) = 0 AS pass
)
SELECT run, run_check, card_no, txn_no, txn_at, txn_kind, total_amount,
       CAST(round(CAST(total_amount AS DECIMAL(20, 0)) * pct * 0.01, 0) AS BIGINT) AS levy
FROM d, ok WHERE ok.pass
