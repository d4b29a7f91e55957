-- Two summary rows per month of 2020 with an in-scope advance (joined to txn_kind only).
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id, total_amount
  FROM card_txn
  WHERE txn_at >= TIMESTAMP '2020-01-01' AND txn_at < TIMESTAMP '2021-01-01'
), scoped AS (
  SELECT m.*, k.name FROM m JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id
  WHERE upper(coalesce(k.name, '')) LIKE '%AVANCE%'
), d AS (
  SELECT s.txn_at, substr(s.name, 1, 40) AS kind40, coalesce(s.total_amount, 0) AS v
  FROM scoped s
  JOIN credit_card c ON c.card_no = s.card_no
  JOIN bank_client b ON b.run = c.run
), lev AS (
  SELECT date_trunc('month', txn_at) AS month,
         CASE WHEN upper(coalesce(kind40, '')) LIKE '%SUPER%' OR upper(coalesce(kind40, '')) LIKE '%SÚPER%'
              THEN 'Súper Avance' ELSE 'Avance' END AS txn_type,
         v,
         CAST(round(CAST(v AS DECIMAL(20, 0)) * (SELECT levy_pct FROM levy_band lb
                      WHERE d.v BETWEEN lb.band_low AND lb.band_high
                      ORDER BY lb.band_low, lb.band_high LIMIT 1) * 0.01, 0) AS BIGINT) AS levy
  FROM d
), grid AS (
  SELECT DISTINCT date_trunc('month', txn_at) AS month, t.txn_type
  FROM scoped, (VALUES ('Avance'), ('Súper Avance')) t(txn_type)
)
SELECT strftime(g.month, '%m%Y') AS month_year, g.txn_type,
       CAST(coalesce(SUM(l.v), 0) AS BIGINT) AS total_amount,
       CAST(coalesce(SUM(l.levy), 0) AS BIGINT) AS levy_total
FROM grid g LEFT JOIN lev l ON l.month = g.month AND l.txn_type = g.txn_type
GROUP BY g.month, g.txn_type
