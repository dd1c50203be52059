"""Parse and serialize well-known text (WKT).

The parser reduces the input in stages, so that grammar checks only run on short strings::

    text     geometrycollection ( multipoint (1 2, 3 4), polygon empty )
    tidy     GEOMETRYCOLLECTION(MULTIPOINT((1 2),(3 4)),POLYGON e)
    outline  GEOMETRYCOLLECTION(MULTIPOINT(p,p),POLYGON e)
    nesting  cg,g)
    layout   GeometryCollection(MultiPoint(0,0),Polygon EMPTY)

Malformed tokens remain in the ``nesting`` string and fail validation there. Coordinates are then extracted from the
normalized ``tidy`` string. Serialization substitutes them back into the ``layout`` template. The patterns use
possessive quantifiers because Java's greedy ones recurse and would overflow the stack on a long ring.

Polygons in the format that GIS tools typically write take a fast path, validated by a single regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from arpent.functions.binding import let_sql
from arpent.functions.geometry import geometry_sql, is_empty_sql, xy_sql

_NUMBER = r"[+-]?+(?:\d{1,99}+(?:\.\d*+)?+|\.\d++)(?:E(?:-\d++|\+?0*\d{1,2}+))?+"
_COORD_PAIR = f"{_NUMBER} {_NUMBER}"
# Matches geometries with no nested geometries. The tokens p, l, a and e stand for point, line, polygon and EMPTY.
_SIMPLE_GEOMETRY = "|".join(
    [
        rf"MULTI{kind}(?:\([{token}e](?:,[{token}e])*+\)| e)|{kind}(?:{token}| e)"
        for kind, token in (("POINT", "p"), ("LINESTRING", "l"), ("POLYGON", "a"))
    ]
    + ["GEOMETRYCOLLECTION e"]
)
_FAST_PATH_PAIR = r"-?+\d{1,20}+\.?+\d{0,40}+ -?+\d{1,20}+\.?+\d{0,40}+"
_FAST_PATH_RING = rf"\({_FAST_PATH_PAIR}(?:, ?+{_FAST_PATH_PAIR})++\)"
_FAST_PATH_RINGS = rf"\({_FAST_PATH_RING}(?:, ?+{_FAST_PATH_RING})*+\)"
_FAST_PATH_POLYGONS = rf"^(?:POLYGON ?+{_FAST_PATH_RINGS}|MULTIPOLYGON ?+\({_FAST_PATH_RINGS}(?:, ?+{_FAST_PATH_RINGS})*+\))\z"
_TYPE_KEYWORDS = ("Multi", "Point", "LineString", "Polygon", "GeometryCollection")


def regexp_replace_chain_sql(text: str, *rules: tuple[str, str]) -> str:
    """Apply each (pattern, replacement) rule to ``text`` in order."""
    for pattern, replacement in rules:
        text = f"regexp_replace({text}, r'{pattern}', '{replacement}')"
    return text


def _tidy_sql(text: str) -> str:
    """Normalize WKT: uppercase, strip extra whitespace, shorten EMPTY to ``e`` and parenthesize MULTIPOINT members."""
    normalized = regexp_replace_chain_sql(
        f"upper({text})",
        (r"\s(?:\s++|(?<! ))", " "),
        (r" (?:(?=[(),])|(?<=[(),] ))", ""),
    )
    member_pattern = (
        r"((?:MULTIPOINT\(|\G(?!^),)(?:e,)*+)(?:\(([^(),]++)\)|([-+.\d][^(),]*+))"
    )
    return let_sql(
        {"spaced": f"replace(trim({normalized}), 'EMPTY', 'e')"},
        f"IF(contains(spaced, 'MULTIPOINT'), {regexp_replace_chain_sql('spaced', (member_pattern, '$1($2$3)'))}, spaced)",
    )


def _is_well_nested_sql(outline: str) -> str:
    depth = (
        "aggregate(split(nesting, ''), 0, (depth, mark) -> CASE mark WHEN 'c' THEN depth + 1 "
        "WHEN ')' THEN depth - 1 WHEN ',' THEN IF(depth > 0, depth, NULL) ELSE depth END)"
    )
    return let_sql(
        {
            "nesting": regexp_replace_chain_sql(
                outline, (_SIMPLE_GEOMETRY, "g"), (r"GEOMETRYCOLLECTION\(", "c")
            )
        },
        rf"nesting = 'g' OR nesting RLIKE r'^c*+g\)*+(?:,c*+g\)*+)*+$' AND {depth} = 0",
    )


def _parse_members_sql(text: str, kind: str, pattern: str, member_expr: str) -> str:
    sections = f"IF(contains({text}, '{kind}'), array_join(regexp_extract_all({text}, '{kind}([^GLMP]*+)'), ''), '')"
    return f"transform(regexp_extract_all({sections}, r'{pattern}'), member -> {member_expr})"


def _parse_vertex_sql(pair: str) -> str:
    return xy_sql(
        f"double(substring_index({pair}, ' ', 1))",
        f"double(substring_index({pair}, ' ', -1))",
    )


def _parse_path_sql(pairs: str) -> str:
    return f"transform(split({pairs}, ','), pair -> {_parse_vertex_sql('pair')})"


def _parse_rings_sql(paths: str) -> str:
    return rf"transform(split({paths}, r'\),\('), ring -> {_parse_path_sql('ring')})"


def _null_if_unclosed_sql(shape: str) -> str:
    is_closed = "forall(flatten(shape.polygons), ring -> size(ring) >= 4 AND ring[0] = element_at(ring, -1))"
    return let_sql({"shape": shape}, f"IF({is_closed}, shape, NULL)")


def _parse_polygons_fast_sql(text: str) -> str:
    body = f"btrim(IF(contains({text}, ', '), replace({text}, ', ', ','), {text}), 'MULTIPOLYGON ()')"
    polygons = rf"transform(split({body}, r'\)\),\(\('), member -> {_parse_rings_sql('member')})"
    return _null_if_unclosed_sql(
        geometry_sql(
            f"IF(startswith({text}, 'M'), 'MultiPolygon', 'Polygon')", polygons=polygons
        )
    )


def _parse_geometry_sql(text: str) -> str:
    coords_pattern = r"\(([-+.\d][^()]*+)\)"
    rings = _parse_rings_sql("member")
    layout = "replace(translate(outline, 'pla', '012'), 'e', 'EMPTY')"
    for keyword in _TYPE_KEYWORDS:
        layout = f"replace({layout}, '{keyword.upper()}', '{keyword}')"
    geom = geometry_sql(
        kind="regexp_extract(spelt, '^([A-Za-z]+)')",
        points=_parse_members_sql(
            "tidy", "POINT", coords_pattern, _parse_vertex_sql("member")
        ),
        lines=_parse_members_sql(
            "tidy", "LINESTRING", coords_pattern, _parse_path_sql("member")
        ),
        polygons=_parse_members_sql(
            "tidy", "POLYGON", r"\(\(([-+.\d][^()]*+(?:\),\([^()]++)*+)\)\)", rings
        ),
        layout=r"IF(spelt RLIKE r'Collection\(|[(,]EMPTY', spelt, NULL)",
    )
    outline = regexp_replace_chain_sql(
        "tidy",
        (rf"\({_COORD_PAIR}(?:,{_COORD_PAIR})++\)", "l"),
        (rf"\({_COORD_PAIR}\)", "p"),
        (r"(?<!LINESTRING)\(l(?:,l)*+\)", "a"),
    )
    validated_geom = let_sql({"spelt": layout}, _null_if_unclosed_sql(geom))
    bindings = {"tidy": _tidy_sql(text), "outline": outline}
    return let_sql(
        bindings, f"IF({_is_well_nested_sql('outline')}, {validated_geom}, NULL)"
    )


def from_wkt(text: str) -> Column:
    """Parse 2D WKT, ignoring case and extra whitespace. Return null if it is malformed."""
    return expr(
        f"IF({text} RLIKE r'{_FAST_PATH_POLYGONS}', {_parse_polygons_fast_sql(text)}, {_parse_geometry_sql(text)})"
    )


def layout_sql(geom: str) -> str:
    """Build a geometry's text template, with placeholders 0, 1 and 2 for point, line and polygon coordinates."""
    counts = [f"size({geom}.{field})" for field in ("points", "lines", "polygons")]

    def join_placeholders(*tokens: str) -> str:
        repeated = (
            f"array_repeat('{token}', {count})" for token, count in zip(tokens, counts)
        )
        return f"array_join({' || '.join(repeated)}, ',')"

    return f"""coalesce({geom}.layout, {geom}.kind || CASE
        WHEN {is_empty_sql(geom)} THEN ' EMPTY'
        WHEN {geom}.kind = 'GeometryCollection' THEN '(' || {join_placeholders("Point0", "LineString1", "Polygon2")} || ')'
        WHEN {geom}.kind LIKE 'Multi%' THEN '(' || {join_placeholders(*"012")} || ')'
        ELSE {join_placeholders(*"012")} END)"""


def _format_number_sql(value: str, decimals: int | None) -> str:
    """Format a number as a plain decimal, avoiding Java's scientific notation for very small and large values."""
    fixed_point = regexp_replace_chain_sql(
        "format_string('%.40f', number)", (r"\.?0*+$", "")
    )
    formatted = let_sql(
        {"number": value if decimals is None else f"round({value}, {decimals})"},
        f"IF(abs(number) >= 1E-3 AND abs(number) < 1E7 AND number != rint(number), string(number), {fixed_point})",
    )
    if decimals is None:
        return formatted
    # Rounding is expensive, so skip it for numbers that already have few enough digits.
    is_short = f"octet_length(digits) <= {decimals + 2} AND NOT contains(digits, 'E') AND NOT endswith(digits, '.0')"
    return let_sql(
        {"digits": f"string({value})"}, f"IF({is_short}, digits, {formatted})"
    )


def fill_layout_sql(
    geom: str,
    layout: str,
    vertex_fmt: str,
    point_fmt: str,
    list_fmt: str,
    decimals: int | None,
) -> str:
    """Replace each placeholder in ``layout`` with its member's coordinates, formatted by the three SQL templates."""
    vertex = vertex_fmt.format(
        _format_number_sql("vertex.x", decimals),
        _format_number_sql("vertex.y", decimals),
    )
    path = list_fmt.format(f"array_join(transform(path, vertex -> {vertex}), ',')")
    rings = list_fmt.format(f"array_join(transform(rings, path -> {path}), ',')")
    members = (
        f"transform({geom}.points, vertex -> {point_fmt.format(vertex)}) || transform({geom}.lines, path -> {path}) "
        f"|| transform({geom}.polygons, rings -> {rings})"
    )
    slots = "sort_array(transform(regexp_extract_all(frame, '([012])'), (sort, i) -> named_struct('s', sort, 'i', i)))"
    ordered = f"sort_array(zip_with({slots}, {members}, (slot, member) -> named_struct('i', slot.i, 'm', member))).m"
    filled = f"zip_with(split(frame, '[012]'), {ordered}, (before, member) -> concat_ws('', before, member))"
    return f"IF({geom} IS NULL, NULL, {let_sql({'frame': layout}, f"array_join({filled}, '')")})"


def to_wkt(geom: str = "geom", decimals: int | None = None) -> Column:
    """Serialize a geometry as compact uppercase WKT without scientific notation, rounding to ``decimals`` if given."""
    parens_fmt = "'(' || {} || ')'"
    return expr(
        fill_layout_sql(
            geom,
            f"upper({layout_sql(geom)})",
            "{} || ' ' || {}",
            parens_fmt,
            parens_fmt,
            decimals,
        )
    )
