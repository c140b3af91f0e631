WITH versions AS ${status_versions},
sound AS (FROM versions WHERE valid_from <= valid_to),
faults AS (
    SELECT version_id, 'incomplete' AS fault FROM versions
    WHERE store_id IS NULL OR category_id IS NULL OR valid_from IS NULL OR valid_to IS NULL
    UNION
    SELECT version_id, 'inverted' FROM versions WHERE valid_to < valid_from
    UNION
    SELECT version_id, 'bad_value' FROM versions WHERE (attribute_value IN ('S', 'O', 'T', 'C')) IS NOT TRUE
    UNION
    SELECT v.version_id, 'overlap' FROM sound v JOIN sound o USING (store_id, category_id)
    WHERE o.version_id <> v.version_id AND o.valid_from <= v.valid_to AND v.valid_from <= o.valid_to
    UNION
    SELECT v.version_id, 'gap_before' FROM sound v JOIN sound o USING (store_id, category_id)
    WHERE o.valid_from < v.valid_from
    GROUP BY v.version_id
    HAVING bool_and(o.valid_to < v.valid_from - INTERVAL 1 SECOND)
)
SELECT version_id, fault, store_id, category_id FROM faults JOIN versions USING (version_id)
