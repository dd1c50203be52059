"""DuckDB SQL for selecting the points to cluster."""

from arpent.queries.labels_sql import WITH_LABELS

CLUSTERING_CANDIDATES = f"""{WITH_LABELS}
SELECT DISTINCT code_postal, lon + 0 * lat AS lon, lat + 0 * lon AS lat, reg, coalesce(srid, 2154) AS srid
FROM addresses JOIN municipalities ON com = code_insee LEFT JOIN crs_lookup ON region_code = reg
ANTI JOIN addresses_label USING (code_postal)
WHERE code_postal IS NOT NULL
"""
