"""DuckDB SQL for the labelling jobs. Point-in-polygon tests filter zones by bounding box, then check every edge."""

ZONE_EDGES_CTES = r"""
zone AS MATERIALIZED (SELECT row_number() OVER () AS zone_no, * FROM zones),
ring AS (
    SELECT zone_no, [regexp_split_to_array(trim(pair), '\s+')::DOUBLE[] FOR pair IN string_split(body, ',')] AS path
    FROM (SELECT zone_no, unnest(regexp_extract_all(wkt, '\(([^()]+)\)', 1)) AS body FROM zone)),
side AS MATERIALIZED (
    SELECT zone_no, a[1] AS x0, a[2] AS y0, b[1] AS x1, b[2] AS y1
    FROM (SELECT zone_no, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM ring)),
box AS (SELECT zone_no, min(x0) AS west, max(x0) AS east, min(y0) AS south, max(y0) AS north FROM side GROUP BY ALL),
only_code AS (
    SELECT ltrim(code_commune_insee, '0') AS match_key, min(code_postal) AS registry_code
    FROM postal_registry GROUP BY ALL HAVING count(DISTINCT [code_postal]) = 1)
"""


def build_voting_ctes(points: str) -> str:
    """Build the CTEs ``<points>_row``, ``_contact``, ``_inside``, ``_vote`` and ``_label`` for a table of points."""
    return f"""
{points}_row AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {points}),
{points}_contact AS MATERIALIZED (
    SELECT row_no, zone_no,
        count_if((x0 <= lon) != (x1 <= lon) AND lat < y0 + (lon - x0) / (x1 - x0) * (y1 - y0)) % 2 = 1 AS enclosed,
        bool_or(lon BETWEEN least(x0, x1) AND greatest(x0, x1) AND lat BETWEEN least(y0, y1) AND greatest(y0, y1)
            AND abs((x1 - x0) * (lat - y0) - (y1 - y0) * (lon - x0))
                <= 1e-13 * sqrt((x1 - x0) ** 2 + (y1 - y0) ** 2)) AS on_ring
    FROM {points}_row JOIN box ON lon BETWEEN west AND east AND lat BETWEEN south AND north JOIN side USING (zone_no)
    GROUP BY row_no, zone_no),
{points}_inside AS (SELECT * FROM {points}_contact JOIN {points}_row USING (row_no) WHERE enclosed AND NOT on_ring),
{points}_vote AS (
    SELECT zone_no, code_postal, count(*) AS votes, (sum(count(*)) OVER (PARTITION BY zone_no))::BIGINT AS total_votes,
        row_number() OVER (PARTITION BY zone_no ORDER BY count(*) DESC, code_postal NULLS LAST) AS place
    FROM {points}_inside GROUP BY zone_no, code_postal),
{points}_label AS (
    SELECT zone.zone_no, code_iris, code_insee, coalesce(registry_code, vote.code_postal) AS code_postal,
        CASE WHEN registry_code IS NOT NULL THEN 'registry' WHEN vote.code_postal IS NOT NULL THEN 'vote' ELSE 'none'
            END AS label_rule,
        coalesce(total_votes, 0) AS total_votes
    FROM zone LEFT JOIN only_code ON match_key = ltrim(code_insee, '0')
    LEFT JOIN {points}_vote AS vote ON vote.zone_no = zone.zone_no AND place = 1)
"""


WITH_LABELS = f"WITH {ZONE_EDGES_CTES}, {build_voting_ctes('addresses')}"

ZONE_LABELS = f"{WITH_LABELS} SELECT code_iris, code_insee, code_postal, label_rule FROM addresses_label"

ADDRESSES_IN_ZONES = f"""{WITH_LABELS}
SELECT id, code_postal, lon, lat, code_iris, zone.code_insee AS zone_insee
FROM addresses_inside JOIN zone USING (zone_no)
"""

ZONE_VOTE_COUNTS = f"""{WITH_LABELS}
SELECT code_iris, code_postal, votes, votes / total_votes AS share FROM addresses_vote JOIN zone USING (zone_no)
"""

ZONE_MAJORITY_CODES = f"""{WITH_LABELS}
SELECT code_iris, one.code_postal AS winner, coalesce(one.votes, 0) AS winner_votes,
    two.code_postal AS runner_up, coalesce(two.votes, 0) AS runner_up_votes,
    coalesce(one.total_votes, 0) AS total_votes,
    (SELECT count(*) FROM addresses_vote AS vote WHERE vote.zone_no = zone.zone_no)::INT AS candidates,
    coalesce(one.votes = two.votes, false) AS tied
FROM zone
LEFT JOIN addresses_vote AS one ON one.zone_no = zone.zone_no AND one.place = 1
LEFT JOIN addresses_vote AS two ON two.zone_no = zone.zone_no AND two.place = 2
"""

LABEL_RULE_CONFLICTS = f"""{WITH_LABELS},
leader AS (
    SELECT zone_no, arg_min(code_postal, place) AS address_code, max(votes) AS address_votes
    FROM addresses_vote WHERE code_postal IS NOT NULL GROUP BY zone_no)
SELECT code_iris, code_insee, code_postal AS registry_code, coalesce(votes, 0) AS registry_votes, address_code,
    address_votes, coalesce(address_code IN (SELECT code_postal FROM postal_registry), false) AS listed
FROM addresses_label JOIN leader USING (zone_no) LEFT JOIN addresses_vote USING (zone_no, code_postal)
WHERE label_rule = 'registry' AND address_votes > coalesce(votes, 0)
"""

MISPLACED_ADDRESSES = f"""{WITH_LABELS},
owner AS (SELECT zone_no, ltrim(code_insee, '0') AS match_key FROM zone JOIN box USING (zone_no)),
at_home AS (
    SELECT row_no FROM addresses_contact JOIN addresses_row USING (row_no) JOIN owner USING (zone_no)
    WHERE (enclosed OR on_ring) AND match_key = ltrim(code_insee, '0')),
found AS (
    SELECT row_no, count(*) AS zone_rows, min(zone.code_insee) AS found_insee
    FROM addresses_inside JOIN zone USING (zone_no) GROUP BY row_no)
SELECT id, code_insee, code_postal, lon, lat, coalesce(zone_rows, 0)::INT AS zone_rows, found_insee
FROM addresses_row LEFT JOIN found USING (row_no)
WHERE lon + lat IS NOT NULL AND ltrim(code_insee, '0') IN (SELECT match_key FROM owner)
    AND row_no NOT IN (SELECT row_no FROM at_home)
"""
