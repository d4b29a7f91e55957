-- Instalments numbered within two of their loan's highest number, in schedule order.
SELECT i.* FROM loan_instalment i
JOIN (SELECT loan_no, max(instalment_no) AS m FROM loan_instalment GROUP BY loan_no) x
  ON x.loan_no = i.loan_no AND i.instalment_no >= x.m - 2
ORDER BY i.loan_no, i.due_on, i.instalment_no
