-- Rewards per client from loans granted in 2024 (as_of 2025-03-10).
WITH g AS (
  SELECT client_no, SUM(requested_amount) AS total FROM loan
  WHERE granted_at >= TIMESTAMP '2024-01-01' AND granted_at < TIMESTAMP '2025-01-01'
  GROUP BY client_no
), c AS (
  SELECT b.*, k.name AS kind_name, coalesce(g.total, 0) AS total, CAST(b.run AS VARCHAR) AS s
  FROM bank_client b JOIN client_kind k ON k.client_kind_id = b.client_kind_id
  LEFT JOIN g ON g.client_no = b.client_no
)
SELECT client_no,
       CASE length(s)
         WHEN 7 THEN substr(s, 1, 1) || '.' || substr(s, 2, 3) || '.' || substr(s, 5, 3)
         WHEN 8 THEN substr(s, 1, 2) || '.' || substr(s, 3, 3) || '.' || substr(s, 6, 3)
         WHEN 9 THEN substr(s, 1, 3) || '.' || substr(s, 4, 3) || '.' || substr(s, 7, 3)
         ELSE s END || '-' || upper(run_check) AS run_text,
       substr(trim(upper(first_name || ' ' || coalesce(middle_name, '') || ' ' || last_name || ' '
                         || coalesce(mother_last_name, ''))), 1, 50) AS client_name,
       substr(kind_name, 1, 30) AS client_kind,
       CAST(total AS BIGINT) AS loans_total,
       CAST(floor(total / 100000.0) * 1200
            + CASE WHEN lower(coalesce(kind_name, '')) LIKE '%independ%'
                   THEN floor(total / 100000.0) * CASE WHEN total <= 1000000 THEN 100
                                                       WHEN total <= 3000000 THEN 300 ELSE 550 END
                   ELSE 0 END AS BIGINT) AS reward
FROM c
