-- Answers to reward requests typed as a RUN, from loans granted in 2024 (as_of 2025-03-10).
WITH t AS (
  SELECT entry_id, run_text, upper(replace(replace(replace(run_text, '.', ''), '-', ''), ' ', '')) AS s FROM typed_run
), p AS (
  SELECT entry_id, run_text, right(s, 1) AS chk,
         CASE WHEN regexp_full_match(substr(s, 1, length(s) - 1), '[0-9]{1,10}') THEN CAST(substr(s, 1, length(s) - 1) AS BIGINT) END AS run
  FROM t
), g AS (
  SELECT client_no, SUM(requested_amount) AS total FROM loan
  WHERE granted_at >= TIMESTAMP '2024-01-01' AND granted_at < TIMESTAMP '2025-01-01' GROUP BY client_no
), r AS (
  SELECT b.client_no, b.run, upper(b.run_check) AS chk, coalesce(g.total, 0) AS total, lower(coalesce(k.name, '')) AS kind,
         count(*) OVER (PARTITION BY b.run, upper(b.run_check)) AS alike
  FROM bank_client b JOIN client_kind k ON k.client_kind_id = b.client_kind_id LEFT JOIN g ON g.client_no = b.client_no
), f AS (
  SELECT p.*, r.client_no, r.total, r.kind, min(p.entry_id) OVER (PARTITION BY r.client_no) AS first_entry
  FROM p LEFT JOIN r ON r.run = p.run AND r.chk = p.chk AND r.alike = 1
), a AS (
  SELECT *, CASE WHEN run IS NULL THEN 'invalid' WHEN client_no IS NULL THEN 'unknown'
                 WHEN first_entry < entry_id THEN 'repeated' ELSE 'ok' END AS status
  FROM f
)
SELECT entry_id, run_text, status, client_no, CASE WHEN status = 'ok' THEN CAST(total AS BIGINT) END AS loans_total,
       CASE WHEN status = 'ok' THEN CAST((total // 100000) * (1200 + CASE WHEN kind NOT LIKE '%independ%' THEN 0
            WHEN total <= 1000000 THEN 100 WHEN total <= 3000000 THEN 300 ELSE 550 END) AS BIGINT) END AS reward
FROM a
