WITH names(reference_name) AS (
    VALUES ('retail_reporting.category_id'), ('sku.category_id'), ('store_attribute.category_id'),
           ('store_option.company_id'), ('store_option.initiative_id'), ('store_attribute.type_id')
),
checked(checked_name, id, found, live) AS (
    SELECT 'retail_reporting.category_id', category_id, c.company_id, c.active
    FROM retail_reporting r LEFT JOIN company c ON c.company_id = category_id WHERE r.active
    UNION ALL
    SELECT 'sku.category_id', category_id, c.company_id, c.active
    FROM sku LEFT JOIN company c ON c.company_id = category_id
    UNION ALL
    SELECT 'store_attribute.category_id', category_id, c.company_id, c.active
    FROM store_attribute r LEFT JOIN company c ON c.company_id = category_id WHERE r.active
    UNION ALL
    SELECT 'store_option.company_id', r.company_id, c.company_id, c.active
    FROM store_option r LEFT JOIN company c ON c.company_id = r.company_id WHERE r.active
    UNION ALL
    SELECT 'store_option.initiative_id', r.initiative_id, i.initiative_id, i.active
    FROM store_option r LEFT JOIN initiative i ON i.initiative_id = r.initiative_id WHERE r.active
    UNION ALL
    SELECT 'store_attribute.type_id', r.type_id, t.type_id, t.active
    FROM store_attribute r LEFT JOIN type_code t ON t.type_id = r.type_id AND kind = 'attribute' WHERE r.active
)
SELECT reference_name, count(checked_name) AS checked_rows, count(checked_name) - count(id) AS null_rows,
       count(id) - count(found) AS missing_rows, count(found) FILTER (live IS NOT TRUE) AS inactive_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS missing_ids
FROM names LEFT JOIN checked ON checked_name = reference_name
GROUP BY ALL
