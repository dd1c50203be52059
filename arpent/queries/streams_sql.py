"""DuckDB SQL for the expected results of the streaming jobs after the full feed has been processed."""

from arpent.queries.addresses_sql import MERGED_ADDRESSES
from arpent.queries.labels_sql import WITH_LABELS, build_voting_ctes

_UPSERTS_CTE = (
    "upserts AS (SELECT DISTINCT * FROM address_changes WHERE change_type = 'upsert')"
)

DAILY_CODE_ACTIVITY = f"""
WITH {_UPSERTS_CTE}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, code_postal, count(*) AS upserts,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_upserts,
    count(*) FILTER (lon + lat IS NULL) AS unplaced,
    min(lon + 0 * lat) AS min_lon, min(lat + 0 * lon) AS min_lat,
    max(lon + 0 * lat) AS max_lon, max(lat + 0 * lon) AS max_lat
FROM upserts GROUP BY change_day, code_postal
"""

UNKNOWN_CODE_ALERTS = f"""
WITH {_UPSERTS_CTE},
sighting AS (
    SELECT code_postal, min(make_timestamp(epoch_us(changed_at))) AS seen_at
    FROM upserts ANTI JOIN postal_registry USING (code_postal)
    WHERE code_postal IS NOT NULL AND lon + lat IS NOT NULL GROUP BY code_postal, lon, lat)
SELECT code_postal, count(*) AS positions, min(seen_at) AS first_seen_at, list(seen_at ORDER BY seen_at)[5] AS alert_at
FROM sighting GROUP BY code_postal HAVING count(*) >= 5
"""

LOCATED_CHANGES = f"""{WITH_LABELS}, {_UPSERTS_CTE}, {build_voting_ctes("upserts")}
SELECT change.change_id, change.id, change.code_postal, (count(zone_no) OVER (PARTITION BY row_no))::INT AS zone_rows,
    code_iris, label.code_postal AS zone_label, change.code_postal = label.code_postal AS agrees
FROM upserts_row AS change LEFT JOIN upserts_inside USING (row_no) LEFT JOIN addresses_label AS label USING (zone_no)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY code_iris NULLS LAST, label.code_postal NULLS LAST) = 1
"""

CURRENT_ZONE_LABELS = f"""{WITH_LABELS}, merged AS ({MERGED_ADDRESSES}), {build_voting_ctes("merged")}
SELECT later.code_iris, earlier.code_postal AS code_before, later.code_postal, later.label_rule, later.total_votes
FROM addresses_label AS earlier JOIN merged_label AS later USING (zone_no)
"""
