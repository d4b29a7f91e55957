-- Full client names in the fixed-spacing and compact styles.
SELECT client_no,
       concat_ws(' ', coalesce(trim(first_name), ''), coalesce(trim(middle_name), ''),
                 coalesce(trim(last_name), ''), coalesce(trim(mother_last_name), '')) AS name_fixed,
       trim(first_name || ' ' || CASE WHEN middle_name IS NOT NULL AND middle_name <> '' THEN middle_name || ' ' ELSE '' END
            || last_name || ' ' || coalesce(mother_last_name, '')) AS name_compact
FROM bank_client
