-- Fine and notice of the loans due in June 2025 that paid nothing in May.
WITH f AS (
  SELECT loan_no, min(due_on) FILTER (due_on >= TIMESTAMP '2025-06-01') AS due,
         coalesce(bool_or(month(due_on) = 5 AND paid_on IS NOT NULL), false) AS paid1,
         coalesce(bool_or(month(due_on) = 4 AND paid_on IS NOT NULL), false) AS paid2
  FROM loan_instalment WHERE due_on >= TIMESTAMP '2025-04-01' AND due_on < TIMESTAMP '2025-07-01' GROUP BY loan_no
)
SELECT loan_no, CAST(202506 AS BIGINT) AS period, CAST(CASE WHEN paid2 THEN 1 ELSE 2 END AS INTEGER) AS missed,
       CAST(CASE WHEN paid2 THEN 29509 ELSE 59018 END AS BIGINT) AS fine,
       'Se realizara el corte del combustible y agua' || CASE WHEN paid2 THEN '' ELSE ' a contar del ' || strftime(due, '%d/%m/%Y') END AS notice
FROM f WHERE due IS NOT NULL AND NOT paid1
