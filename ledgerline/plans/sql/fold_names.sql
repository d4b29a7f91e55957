-- Surnames trimmed, upper-cased and stripped of precomposed accents.
SELECT client_no, last_name,
       translate(upper(trim(last_name)), 'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN') AS folded
FROM bank_client
