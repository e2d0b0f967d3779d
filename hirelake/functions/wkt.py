"""Parse and validate WKT ``POLYGON`` / ``MULTIPOLYGON`` outlines with built-in column functions.

The text is rewritten into JSON arrays (``(`` -> ``[``, ``x y`` -> ``[x,y]``) and read with
``from_json`` into polygons of rings of ``[lon, lat]`` points, so the work stays in the JVM.
A rewritten value only counts as parsed when ``from_json`` consumed all of it: the bracket
skeleton of the input must equal that of the parsed value written back out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGON_JSON = "array<array<array<double>>>"
MULTIPOLYGON_JSON = "array<array<array<array<double>>>>"

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _json_body(body: Column) -> Column:
    """Rewrite WKT coordinate text (after the keyword) into a JSON array literal."""
    s = F.regexp_replace(body, r"\s+", " ")
    # numbers JSON cannot read: '.5' / '-.5' (no leading zero), '5.' (no fraction), '+5'
    s = F.regexp_replace(s, r"(^|[^0-9.])([+-]?)\.([0-9])", "$1$20.$3")
    s = F.regexp_replace(s, r"([0-9])\.(?![0-9])", "$1.0")
    s = F.regexp_replace(s, r"(^|[^0-9eE])\+([0-9])", "$1$2")
    s = F.regexp_replace(s, rf"({_NUMBER}) ({_NUMBER})", "[$1,$2]")
    s = F.translate(s, "()", "[]")
    return F.regexp_replace(s, " ", "")


def _skeleton(c: Column) -> Column:
    return F.regexp_replace(c, r"[^\[\],]", "")


def parse_outline(text: Column | str) -> Column:
    """Struct ``(kind, coordinates, polygons, rings, points, valid)`` of one WKT outline.

    ``kind`` is POLYGON, MULTIPOLYGON or EMPTY (``POLYGON EMPTY``), NULL when the text does
    not parse; ``coordinates`` are polygons of rings of ``[lon, lat]``; counts include the
    closing point of each ring; ``valid`` also needs closed rings of at least four points and
    longitudes and latitudes in range. Self-intersection is not checked.
    """
    t = F.col(text) if isinstance(text, str) else text
    flat = F.trim(F.regexp_replace(t, r"\s+", " "))
    upper = F.upper(flat)
    is_empty = upper.rlike(r"^POLYGON ?EMPTY$")
    is_multi = upper.rlike(r"^MULTIPOLYGON ?\(")
    is_poly = upper.rlike(r"^POLYGON ?\(")
    body = F.regexp_replace(flat, r"^[A-Za-z]+ ?", "")
    js = _json_body(body)
    poly = F.from_json(js, POLYGON_JSON)
    multi = F.from_json(js, MULTIPOLYGON_JSON)
    parsed = (F.when(is_multi, multi).when(is_poly, F.array(poly)))
    whole = _skeleton(js) == _skeleton(F.when(is_multi, F.to_json(multi)).when(is_poly, F.to_json(poly)))
    shape_ok = F.forall(parsed, lambda p: (F.size(p) > 0) & F.forall(
        p, lambda r: (F.size(r) > 0) & F.forall(
            r, lambda pt: (F.size(pt) == 2) & F.forall(pt, lambda v: v.isNotNull() & ~F.isnan(v)))))
    ok = parsed.isNotNull() & whole & F.coalesce(shape_ok, F.lit(False))
    coords = F.when(is_empty, F.array().cast(MULTIPOLYGON_JSON)).when(ok, parsed)
    kind = (F.when(is_empty, F.lit("EMPTY"))
             .when(ok & is_multi, F.lit("MULTIPOLYGON")).when(ok & is_poly, F.lit("POLYGON")))
    rings_of = F.flatten(coords)
    n_polygons = F.size(coords)
    n_rings = F.size(rings_of)
    n_points = F.aggregate(rings_of, F.lit(0), lambda acc, r: acc + F.size(r))
    ring_ok = F.forall(rings_of, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1)))
    range_ok = F.forall(rings_of, lambda r: F.forall(
        r, lambda pt: (F.abs(pt[0]) <= 180) & (F.abs(pt[1]) <= 90)))
    valid = kind.isNotNull() & F.coalesce(ring_ok & range_ok, F.lit(False))
    return F.struct(
        kind.alias("kind"), coords.alias("coordinates"),
        F.when(kind.isNotNull(), n_polygons).cast("int").alias("polygons"),
        F.when(kind.isNotNull(), n_rings).cast("int").alias("rings"),
        F.when(kind.isNotNull(), n_points).cast("int").alias("points"),
        valid.alias("valid"))


def boundary_geometry(outlines: DataFrame) -> DataFrame:
    """One row per outline row: district, kind, coordinates, counts and validity."""
    g = outlines.select(F.col("District").alias("district"), parse_outline("Geometry").alias("g"))
    return g.select("district", "g.kind", "g.coordinates", "g.polygons", "g.rings", "g.points", "g.valid")


def invalid_outlines(outlines: DataFrame) -> DataFrame:
    """Outline rows whose text is not valid POLYGON or MULTIPOLYGON WKT, with the reason."""
    g = boundary_geometry(outlines)
    reason = F.when(F.col("kind").isNull(), F.lit("unparsed")).otherwise(F.lit("invalid_rings_or_range"))
    return g.where(~F.col("valid")).select("district", "kind", reason.alias("reason"))
