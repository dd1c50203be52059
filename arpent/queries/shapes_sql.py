"""DuckDB SQL that validates the key column of the drawn areas."""

KEY_VIOLATIONS = """
WITH keys AS (SELECT code_postal, count(*) AS row_count, min(area_id) AS first_area_id FROM drawn_areas GROUP BY ALL)
SELECT code_postal, 'null' AS violation, row_count, first_area_id FROM keys WHERE code_postal IS NULL
UNION ALL
SELECT code_postal, 'duplicate', row_count, first_area_id FROM keys WHERE code_postal IS NOT NULL AND row_count > 1
UNION ALL
SELECT code_postal, 'too_long', row_count, first_area_id FROM keys WHERE length(code_postal) > 5
"""
