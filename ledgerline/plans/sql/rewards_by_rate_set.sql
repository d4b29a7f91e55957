-- Rewards that the loans granted in 2024 would cost under two sets of limits and pesos.
WITH sets(rate_set, l1, l2, unit) AS (VALUES ('current', 1000000, 3000000, 1200), ('raised', 2000000, 6000000, 1500)),
g AS (
  SELECT client_no, sum(requested_amount) AS total FROM loan
  WHERE granted_at >= TIMESTAMP '2024-01-01' AND granted_at < TIMESTAMP '2025-01-01' GROUP BY client_no
), c AS (
  SELECT rate_set, (coalesce(g.total, 0) // 100000) * unit AS plain,
         CASE WHEN lower(coalesce(k.name, '')) LIKE '%independ%' THEN (coalesce(g.total, 0) // 100000)
              * CASE WHEN coalesce(g.total, 0) <= l1 THEN 100 WHEN coalesce(g.total, 0) <= l2 THEN 300 ELSE 550 END ELSE 0 END AS extra
  FROM sets, bank_client b JOIN client_kind k ON k.client_kind_id = b.client_kind_id LEFT JOIN g ON g.client_no = b.client_no
)
SELECT rate_set, count(*) FILTER (plain + extra > 0) AS clients, CAST(coalesce(sum(plain + extra), 0) AS BIGINT) AS reward,
       CAST(coalesce(sum(extra), 0) AS BIGINT) AS extra
FROM sets LEFT JOIN c USING (rate_set) GROUP BY rate_set
