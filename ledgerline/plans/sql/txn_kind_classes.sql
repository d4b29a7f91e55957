-- Points category and levy flags per movement kind.
SELECT txn_kind_id, name,
       CASE WHEN upper(coalesce(name, '')) LIKE '%SUPER%' THEN 'super'
            WHEN upper(coalesce(name, '')) LIKE '%AVANCE%' THEN 'advance' ELSE 'purchase' END AS points_category,
       upper(coalesce(name, '')) LIKE '%AVANCE%' AS levy_scope,
       upper(coalesce(substr(name, 1, 40), '')) LIKE '%SUPER%'
         OR upper(coalesce(substr(name, 1, 40), '')) LIKE '%SÚPER%' AS levy_super,
       upper(coalesce(name, '')) LIKE '%AVANCE%' AND upper(coalesce(name, '')) NOT LIKE '%COMPRA%' AS strict_scope,
       upper(coalesce(name, '')) LIKE 'S%PER%' AS strict_super
FROM txn_kind
