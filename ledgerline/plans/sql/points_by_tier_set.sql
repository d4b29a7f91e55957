-- Points that 2024 would cost under four sets of spend tiers; sets with bad limits are not priced.
WITH sets(tier_set, status, l1, h1, l2, h2, l3) AS (
  VALUES ('current', 'ok', 500000, 700000, 700001, 900000, 900001), ('raised', 'ok', 1000000, 2000000, 2000001, 4000000, 4000001),
         ('inverted', 'inverted', 700000, 500000, 700001, 900000, 900001), ('incomplete', 'incomplete', 500000, 700000, 700001, NULL, 900001)
), h AS (
  SELECT c.run, m.amount, m.txn_kind_id
  FROM (SELECT DISTINCT card_no, txn_no, txn_kind_id, amount FROM card_txn
        WHERE txn_at >= TIMESTAMP '2024-01-01' AND txn_at < TIMESTAMP '2025-01-01') m
  JOIN credit_card c ON c.card_no = m.card_no
), spend AS (
  SELECT run, sum(amount) AS total FROM h GROUP BY run
), scored AS (
  SELECT CAST(floor(coalesce(h.amount, 0) / 100000.0) AS BIGINT) AS blocks, s.total, upper(coalesce(k.name, '')) AS kind
  FROM h JOIN spend s ON s.run = h.run JOIN bank_client b ON b.run = h.run JOIN client_kind k ON k.client_kind_id = b.client_kind_id
  JOIN txn_kind t ON t.txn_kind_id = h.txn_kind_id
), priced AS (
  SELECT tier_set, sum(blocks * 250) AS base,
         sum(blocks * CASE WHEN kind NOT LIKE '%DUE%' AND kind NOT LIKE '%PENSION%' AND kind NOT LIKE '%TERCERA%' THEN 0
                           WHEN total BETWEEN l1 AND h1 THEN 300 WHEN total BETWEEN l2 AND h2 THEN 550 WHEN total >= l3 THEN 700 ELSE 0 END) AS extra
  FROM scored, sets GROUP BY tier_set
)
SELECT tier_set, status, CASE WHEN status = 'ok' THEN CAST(coalesce(base + extra, 0) AS BIGINT) END AS points,
       CASE WHEN status = 'ok' THEN CAST(coalesce(extra, 0) AS BIGINT) END AS extra_points
FROM sets LEFT JOIN priced USING (tier_set)
