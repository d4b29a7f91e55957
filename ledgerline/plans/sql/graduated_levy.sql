-- The 2020 levy of each present band, and of the same advances under bands from k squared to (k + 1) squared.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_kind_id, total_amount, coalesce(total_amount, 0) AS v FROM card_txn
  WHERE txn_at >= TIMESTAMP '2020-01-01' AND txn_at < TIMESTAMP '2021-01-01'
), d AS (
  SELECT m.total_amount, m.v, CAST(floor(sqrt(m.v)) AS BIGINT) AS root,
         (SELECT min(band_low) FROM levy_band l WHERE m.v BETWEEN l.band_low AND l.band_high) AS band_low
  FROM m JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id JOIN credit_card c ON c.card_no = m.card_no JOIN bank_client b ON b.run = c.run
  WHERE upper(k.name) LIKE '%AVANCE%'
)
SELECT d.band_low, count(*) AS movements, CAST(coalesce(sum(d.total_amount), 0) AS BIGINT) AS total_amount,
       CAST(sum(round(CAST(v AS DECIMAL(20, 0)) * levy_pct * 0.01, 0)) AS BIGINT) AS levy,
       CAST(sum(round(CAST(v AS DECIMAL(20, 0)) * CAST(least(1000 + root, 5500) AS DECIMAL(9, 0)) * 0.00001, 0)) AS BIGINT) AS graduated_levy
FROM d JOIN levy_band l ON l.band_low = d.band_low GROUP BY d.band_low
