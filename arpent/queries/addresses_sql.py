"""DuckDB reference queries for the address audits and the change feed merge."""


def _within(radius_m: int) -> str:
    """Return a SQL predicate that checks whether ``a`` and ``b`` are within ``radius_m`` by haversine distance."""
    return f"""b.lat BETWEEN a.lat - {radius_m} / 111000 AND a.lat + {radius_m} / 111000
        AND 2 * 6371008.8 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)) <= {radius_m}"""


ADDRESSES_WITHIN_RADIUS = f"""
WITH a AS (
    SELECT DISTINCT code_postal, longitude AS lon, latitude AS lat FROM postal_registry
    WHERE code_postal IS NOT NULL AND longitude + latitude IS NOT NULL),
near AS (SELECT a.*, b.code_postal AS other, 1 AS found FROM a JOIN addresses AS b ON {_within(2000)})
SELECT code_postal, lon AS longitude, lat AS latitude, count(found) AS nearby_addresses,
    count(*) FILTER (other = code_postal) AS own_addresses, count(DISTINCT other) AS nearby_codes
FROM a LEFT JOIN near USING (code_postal, lon, lat) GROUP BY code_postal, lon, lat
"""

ISOLATED_ADDRESS_CODES = f"""
WITH point AS (SELECT DISTINCT code_postal, lon, lat FROM addresses WHERE code_postal IS NOT NULL),
near AS (
    SELECT a.code_postal, a.lon, a.lat, b.code_postal AS other, count(*) AS votes
    FROM point AS a JOIN point AS b ON {_within(100)}
    WHERE a.code_postal != b.code_postal OR a.lon != b.lon OR a.lat != b.lat GROUP BY ALL)
SELECT code_postal, lon, lat, sum(votes)::BIGINT AS neighbours,
    first(other ORDER BY votes DESC, other) AS suggested_code, max(votes) AS suggested_votes
FROM near GROUP BY code_postal, lon, lat HAVING neighbours >= 5 AND NOT bool_or(other = code_postal)
"""

_PROJECTION_CHOICES = """
SELECT reg, count(DISTINCT com) AS municipality_codes, count(code_insee) AS address_rows,
    count(DISTINCT code_postal) AS postal_codes,
    coalesce((SELECT min(srid) FROM crs_lookup WHERE region_code = reg), 2154) AS srid_exact,
    coalesce((SELECT min(srid) FROM crs_lookup WHERE ltrim(region_code, '0') = ltrim(reg, '0')), 2154) AS srid_unpadded
FROM (SELECT DISTINCT com, reg FROM municipalities) LEFT JOIN addresses ON code_insee = com GROUP BY reg
"""
PROJECTION_CHOICE_AUDIT = (
    f"SELECT *, srid_exact != srid_unpadded AS differs FROM ({_PROJECTION_CHOICES})"
)

REGISTRY_RECONCILIATION = """
WITH pair AS (
    SELECT ltrim(code_insee, '0') AS match_key, code_postal, 'addresses' AS source FROM addresses
    UNION ALL SELECT ltrim(code_commune_insee, '0'), code_postal, 'registry' FROM postal_registry),
counted AS (
    SELECT match_key, code_postal, count(*) FILTER (source = 'addresses') AS address_rows,
        count(*) FILTER (source = 'registry') AS registry_rows,
        if(min(source) = max(source), min(source), 'both') AS found_in
    FROM pair WHERE match_key IS NOT NULL AND code_postal IS NOT NULL GROUP BY match_key, code_postal)
SELECT *, address_rows / nullif(sum(address_rows) OVER (PARTITION BY match_key), 0) AS address_share FROM counted
"""

SPLIT_STREETS = """
WITH stretch AS (
    SELECT code_insee, nom_voie, code_postal, count(*) AS address_rows,
        min(try_cast(regexp_extract(numero, '^[0-9]+') AS INT)) AS first_number,
        max(try_cast(regexp_extract(numero, '^[0-9]+') AS INT)) AS last_number
    FROM addresses WHERE code_postal IS NOT NULL GROUP BY ALL),
street AS (SELECT code_insee, nom_voie, count(*) AS street_codes, sum(address_rows) AS total FROM stretch GROUP BY ALL)
SELECT stretch.*, street_codes, address_rows / total AS share
FROM stretch JOIN street USING (code_insee, nom_voie) WHERE street_codes > 1
"""

MERGED_ADDRESSES = """
WITH last_change AS (
    SELECT * FROM address_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, numero, rep, nom_voie, code_postal, code_insee, lon, lat, 'kept' AS origin, NULL::BIGINT AS change_id
FROM addresses ANTI JOIN last_change USING (id)
UNION ALL
SELECT id, numero, rep, nom_voie, code_postal, code_insee, lon, lat,
    if(id IN (SELECT id FROM addresses), 'updated', 'inserted'), change_id
FROM last_change WHERE change_type = 'upsert'
"""
