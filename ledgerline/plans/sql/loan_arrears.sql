-- Loans due in June 2025 with no payment for May 2025; missed is 2 when April 2025 is unpaid too.
WITH f AS (
  SELECT loan_no,
         bool_or(due_on >= TIMESTAMP '2025-06-01' AND due_on < TIMESTAMP '2025-07-01') AS due_now,
         bool_or(due_on >= TIMESTAMP '2025-05-01' AND due_on < TIMESTAMP '2025-06-01' AND paid_on IS NOT NULL) AS paid1,
         bool_or(due_on >= TIMESTAMP '2025-04-01' AND due_on < TIMESTAMP '2025-05-01' AND paid_on IS NOT NULL) AS paid2
  FROM loan_instalment GROUP BY loan_no
)
SELECT loan_no, CAST(202506 AS BIGINT) AS period, CAST(CASE WHEN paid2 THEN 1 ELSE 2 END AS INTEGER) AS missed
FROM f WHERE due_now AND NOT paid1
