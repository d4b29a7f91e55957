-- Stored rows and distinct movements per calendar month.
SELECT CAST(date_trunc('month', txn_at) AS DATE) AS month_start, count(*) AS stored_rows,
       count(DISTINCT (card_no, txn_no)) AS movements
FROM card_txn GROUP BY 1
