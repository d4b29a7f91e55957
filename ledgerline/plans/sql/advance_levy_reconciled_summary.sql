-- Strict levy summary for 2025, one row per month and type with a positive total, under the same gates.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id, total_amount
  FROM card_txn
  WHERE txn_at >= TIMESTAMP '2025-01-01' AND txn_at < TIMESTAMP '2026-01-01'
), scoped AS (
  SELECT m.*, k.name FROM m JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id
  WHERE upper(coalesce(k.name, '')) LIKE '%AVANCE%' AND upper(coalesce(k.name, '')) NOT LIKE '%COMPRA%'
), d AS (
  SELECT s.txn_at, s.name, s.total_amount,
         (SELECT count(*) FROM levy_band lb WHERE s.total_amount BETWEEN lb.band_low AND lb.band_high) AS nb,
         (SELECT min(levy_pct) FROM levy_band lb WHERE s.total_amount BETWEEN lb.band_low AND lb.band_high) AS pct
  FROM scoped s
  JOIN credit_card c ON c.card_no = s.card_no
  JOIN bank_client b ON b.run = c.run
), ok AS (
  SELECT (SELECT count(*) FROM scoped) = (SELECT count(*) FROM d)
         AND (SELECT count(*) FROM d WHERE total_amount IS NULL OR nb <> 1) = 0 AS pass
)
SELECT strftime(date_trunc('month', txn_at), '%m%Y') AS month_year,
       CASE WHEN upper(coalesce(name, '')) LIKE 'S%PER%' THEN 'Súper Avance en Efectivo'
            ELSE 'Avance en Efectivo' END AS txn_type,
       CAST(SUM(total_amount) AS BIGINT) AS total_amount,
       CAST(SUM(round(CAST(total_amount AS DECIMAL(20, 0)) * pct * 0.01, 0)) AS BIGINT) AS levy_total
FROM d, ok WHERE ok.pass
GROUP BY 1, 2
HAVING SUM(total_amount) > 0
