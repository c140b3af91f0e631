FROM ${raise_placeholder_flags}
UNION ALL
FROM ${placeholder_only_rows}
