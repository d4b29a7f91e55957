-- Levy on each registered cash advance of 2020 (as_of 2020-07-01), first band by lower bound.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id, total_amount
  FROM card_txn
  WHERE txn_at >= TIMESTAMP '2020-01-01' AND txn_at < TIMESTAMP '2021-01-01'
), d AS (
  SELECT b.run, b.run_check, m.card_no, m.txn_no, m.txn_at, substr(k.name, 1, 40) AS txn_kind,
         m.total_amount, coalesce(m.total_amount, 0) AS v
  FROM m
  JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id
  JOIN credit_card c ON c.card_no = m.card_no
  JOIN bank_client b ON b.run = c.run
  WHERE upper(coalesce(k.name, '')) LIKE '%AVANCE%'
)
SELECT run, run_check, card_no, txn_no, txn_at, txn_kind, total_amount,
       CAST(round(CAST(v AS DECIMAL(20, 0)) * (SELECT levy_pct FROM levy_band lb
                    WHERE d.v BETWEEN lb.band_low AND lb.band_high
                    ORDER BY lb.band_low, lb.band_high LIMIT 1) * 0.01, 0) AS BIGINT) AS levy
FROM d
