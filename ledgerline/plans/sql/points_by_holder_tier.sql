-- Card holders and their 2024 spend per client kind and points tier.
WITH t AS (
  SELECT c.run, sum(m.amount) AS total
  FROM (SELECT DISTINCT card_no, txn_no, amount FROM card_txn WHERE txn_at >= TIMESTAMP '2024-01-01' AND txn_at < TIMESTAMP '2025-01-01') m
  JOIN credit_card c ON c.card_no = m.card_no GROUP BY c.run
), b AS (
  SELECT client_kind_id, total, CAST(CASE WHEN total BETWEEN 500000 AND 700000 THEN 1 WHEN total BETWEEN 700001 AND 900000 THEN 2
                                          WHEN total >= 900001 THEN 3 ELSE 0 END AS INTEGER) AS tier
  FROM bank_client JOIN t USING (run)
)
SELECT client_kind_id, tier, (SELECT name FROM client_kind k WHERE k.client_kind_id = b.client_kind_id) AS client_kind,
       count(*) AS holders, CAST(coalesce(sum(total), 0) AS BIGINT) AS spend
FROM b GROUP BY client_kind_id, tier
