-- The highest-numbered instalment of each loan.
SELECT DISTINCT i.loan_no, i.instalment_no, i.due_on, i.amount FROM loan_instalment i
JOIN (SELECT loan_no, max(instalment_no) AS m FROM loan_instalment GROUP BY loan_no) x
  ON x.loan_no = i.loan_no AND x.m = i.instalment_no
