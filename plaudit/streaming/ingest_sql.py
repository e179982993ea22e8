"""DuckDB SQL for the ingestion outcome counts over all lines."""

from plaudit.plans.loading_sql import LINES

LINE_OUTCOMES = f"""
SELECT dataset,
    CASE WHEN regexp_full_match(raw, '[[:space:]]*') THEN 'blank' WHEN doc IS NULL THEN 'malformed'
        WHEN id IS NULL THEN 'keyless' ELSE 'accepted' END AS outcome,
    count(*) AS lines, min(position) AS first_line_id, max(position) AS last_line_id
FROM ({LINES}) GROUP BY ALL"""
