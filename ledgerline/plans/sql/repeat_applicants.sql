-- Clients with more than one loan applied for in 2025 (as_of 2026-01-05).
SELECT client_no, count(DISTINCT loan_no) AS loans FROM loan
WHERE applied_at >= TIMESTAMP '2025-01-01' AND applied_at < TIMESTAMP '2026-01-01'
GROUP BY client_no HAVING count(DISTINCT loan_no) > 1
