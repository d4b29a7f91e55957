-- Extra-points and independent-worker flags per client kind.
SELECT client_kind_id, name,
       upper(coalesce(name, '')) LIKE '%DUE%' OR upper(coalesce(name, '')) LIKE '%PENSION%'
         OR upper(coalesce(name, '')) LIKE '%TERCERA%' AS points_extra,
       lower(coalesce(name, '')) LIKE '%independ%' AS independent
FROM client_kind
