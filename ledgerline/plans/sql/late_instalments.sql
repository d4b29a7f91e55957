-- Instalments paid on a later calendar day than due, with days late.
SELECT loan_no, instalment_no, due_on, paid_on,
       CAST(date_diff('day', CAST(due_on AS DATE), CAST(paid_on AS DATE)) AS INTEGER) AS days_late
FROM loan_instalment
WHERE paid_on IS NOT NULL AND CAST(paid_on AS DATE) > CAST(due_on AS DATE)
