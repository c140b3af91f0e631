-- The entries of every setting, as text. DuckDB has no XML reader, so this tracks the depth of the tags.
WITH documents AS (
    SELECT *, row_number() OVER () AS document,
           regexp_extract_all(regexp_replace(setting_xml, '(?s)<!--.*?-->', '', 'g'), '<[^?!][^>]*>') AS tags
    FROM system_setting
),
tags AS (
    SELECT * EXCLUDE (tags), unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM documents
),
steps AS (
    SELECT *, regexp_extract(tag, '^<([^\s/>]+)', 1) AS element,
           CASE WHEN tag LIKE '</%' THEN -1 WHEN tag LIKE '%/>' THEN 0 ELSE 1 END AS step
    FROM tags
),
nested AS (
    SELECT *, sum(step) OVER (PARTITION BY document ORDER BY place) - step AS depth,
           sum(step) OVER (PARTITION BY document) = 0 AS balanced
    FROM steps
),
entries AS (
    SELECT setting_name, active, document,
           map(regexp_extract_all(tag, '(\w+)=("[^"]*"|''[^'']*'')', 1),
               [replace(quoted[2:-2], '&amp;', '&')
                FOR quoted IN regexp_extract_all(tag, '(\w+)=("[^"]*"|''[^'']*'')', 2)]) AS attributes
    FROM nested child
    WHERE balanced AND element = 'Config' AND 'ScanData' = (
        SELECT arg_max(element, place) FROM nested parent
        WHERE parent.document = child.document AND parent.step = 1
          AND parent.depth = child.depth - 1 AND parent.place < child.place)
)
SELECT setting_name, active,
       active AND setting_name = 'SCAN-UNMATCHED-MATERIALID' AND document = (
           SELECT first(document ORDER BY setting_xml NULLS LAST, document) FROM documents
           WHERE active AND setting_name = 'SCAN-UNMATCHED-MATERIALID') AS steers_jobs,
       attributes['CategoryCompanyObjectCode'] AS category_code,
       TRY_CAST(regexp_replace(attributes['OPCOMaterialID'], '^ *$', '0') AS BIGINT) AS own_material_id,
       TRY_CAST(regexp_replace(attributes['AOMMaterialID'], '^ *$', '0') AS BIGINT) AS other_material_id,
       TRY_CAST(attributes['FirstChainSubmittedDate'] AS TIMESTAMP) AS cutoff
FROM entries
