-- Each client's RUN in the by-length, zero-padded and grouped styles.
WITH c AS (SELECT client_no, run, run_check, CAST(run AS VARCHAR) AS s,
                  substr(lpad(CAST(run AS VARCHAR), 8, '0'), 1, 8) AS p FROM bank_client)
SELECT client_no,
       CASE length(s)
         WHEN 7 THEN substr(s, 1, 1) || '.' || substr(s, 2, 3) || '.' || substr(s, 5, 3)
         WHEN 8 THEN substr(s, 1, 2) || '.' || substr(s, 3, 3) || '.' || substr(s, 6, 3)
         WHEN 9 THEN substr(s, 1, 3) || '.' || substr(s, 4, 3) || '.' || substr(s, 7, 3)
         ELSE s END || '-' || upper(run_check) AS by_length,
       substr(p, 1, 2) || '.' || substr(p, 3, 3) || '.' || substr(p, 6, 3) || '-' || run_check AS padded8,
       replace(format('{:,}', run), ',', '.') || '-' || run_check AS grouped
FROM c
