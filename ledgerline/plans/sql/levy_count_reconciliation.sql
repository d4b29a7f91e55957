-- In-scope strict advances of 2025 against those reaching a registered card and client.
WITH m AS (
  SELECT DISTINCT card_no, txn_no, txn_at, txn_kind_id
  FROM card_txn
  WHERE txn_at >= TIMESTAMP '2025-01-01' AND txn_at < TIMESTAMP '2026-01-01'
), scoped AS (
  SELECT m.* FROM m JOIN txn_kind k ON k.txn_kind_id = m.txn_kind_id
  WHERE upper(coalesce(k.name, '')) LIKE '%AVANCE%' AND upper(coalesce(k.name, '')) NOT LIKE '%COMPRA%'
), e AS (SELECT count(*) AS expected FROM scoped),
p AS (SELECT count(*) AS processed FROM scoped s JOIN credit_card c ON c.card_no = s.card_no
      JOIN bank_client b ON b.run = c.run)
SELECT CAST(2025 AS INTEGER) AS year, expected, processed, expected = processed AS balanced FROM e, p
