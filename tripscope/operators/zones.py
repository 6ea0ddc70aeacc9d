"""Neighbourhood zones from GeoJSON documents.

A document's ``features`` array is exploded into one row per feature.
Coordinates are read as raw JSON text first, because their nesting depth
depends on the geometry type, and are decoded afterwards with the schema
that type calls for: a ``Polygon`` is one part, a ``MultiPolygon`` one part
per member, anything else an empty geometry. Properties are kept as a
string map: strings as they are, numbers as written, JSON null as null,
objects as their JSON text, so codes such as ``"013"`` keep their zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.config import DEFAULT_BOROUGH
from tripscope.schemas import GEOJSON_DOCUMENT

# A number, after whatever stands between it and the number before, whole strings included.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'

_EMPTY_PARTS = "array<array<array<struct<lon:double,lat:double>>>>"


def feature_scan(documents: DataFrame) -> DataFrame:
    """One row per element of each document's ``features`` array (nothing filtered).

    Columns: doc_id, feature_pos (0-based), geometry_type, coordinates_json, properties.
    """
    # The parser would write numbers anew, so their text is taken from a copy that has them in quotes.
    quoted = F.regexp_replace("body", _NUMBER, '$1"$2"')
    read = [F.from_json(body, GEOJSON_DOCUMENT)["features"].alias(name) for name, body in (("f", F.col("body")), ("q", quoted))]
    parsed = documents.select("doc_id", F.arrays_zip(*read).alias("features"))
    features = parsed.select("doc_id", F.posexplode("features").alias("feature_pos", "both")).select("doc_id", "feature_pos", "both.*")

    def as_written(name: Column, value: Column) -> Column:
        return F.when(value.startswith("{") | value.startswith("["), value).otherwise(F.col("q.properties")[name])

    return features.select(
        "doc_id",
        F.col("feature_pos").cast("int").alias("feature_pos"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates_json"),
        F.transform_values("f.properties", as_written).alias("properties"),
    )


def _positions_to_ring(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat")))


def polygon_rings(coordinates_json: Column) -> Column:
    """Rings of a Polygon's coordinates, each a list of (lon, lat); third ordinates dropped."""
    rings = F.from_json(coordinates_json, "array<array<array<double>>>")
    return F.transform(rings, _positions_to_ring)


def multipolygon_parts(coordinates_json: Column) -> Column:
    """Parts of a MultiPolygon's coordinates, each a list of rings of (lon, lat)."""
    parts = F.from_json(coordinates_json, "array<array<array<array<double>>>>")
    return F.transform(parts, lambda part: F.transform(part, _positions_to_ring))


def decode_geometry(geometry_type: Column, coordinates_json: Column) -> Column:
    """Parts → rings → points; any type other than Polygon or MultiPolygon gives an empty list."""
    empty = F.array().cast(_EMPTY_PARTS)
    rings = polygon_rings(coordinates_json)
    return (
        F.when((geometry_type == "Polygon") & rings.isNotNull(), F.array(rings))
        .when(geometry_type == "MultiPolygon", F.coalesce(multipolygon_parts(coordinates_json), empty))
        .otherwise(empty)
    )


def polygon_features(features: DataFrame) -> DataFrame:
    """Polygon features with their decoded rings, shell first."""
    return features.where(F.col("geometry_type") == "Polygon").select(
        "doc_id", "feature_pos", polygon_rings(F.col("coordinates_json")).alias("rings")
    )


def multipolygon_members(features: DataFrame) -> DataFrame:
    """One row per member polygon of each MultiPolygon feature, with its rings."""
    return (
        features.where(F.col("geometry_type") == "MultiPolygon")
        .select("doc_id", "feature_pos", F.posexplode(multipolygon_parts(F.col("coordinates_json"))))
        .select("doc_id", "feature_pos", F.col("pos").cast("int").alias("part_no"), F.col("col").alias("rings"))
    )


def feature_properties(features: DataFrame) -> DataFrame:
    """One row per feature and property name, with the value as text."""
    return features.select("doc_id", "feature_pos", F.explode("properties").alias("name", "value"))


def features_where(features: DataFrame, key: str, value: str) -> DataFrame:
    """Features whose property ``key`` equals ``value`` exactly; a missing or null property never matches."""
    return features.where(F.col("properties")[key] == F.lit(value))


def borough_features(features: DataFrame, borough: str = DEFAULT_BOROUGH) -> DataFrame:
    """Features whose BoroName equals ``borough`` exactly (case, spaces and Unicode form count)."""
    return features_where(features, "BoroName", borough).select(
        "doc_id", "feature_pos", F.col("properties")["NTAName"].alias("zone_name")
    )


def latest_per_name(features: DataFrame) -> DataFrame:
    """One feature per non-null NTAName: the last in (doc_id, feature_pos) order wins.

    A grouped ``max_by`` keyed by (doc_id, feature_pos): no sort of the
    features, and partial aggregation before the shuffle.
    """
    named = features.where(F.col("properties")["NTAName"].isNotNull()).withColumn(
        "zone_name", F.col("properties")["NTAName"]
    )
    winner = named.groupBy("zone_name").agg(
        F.max_by(F.struct(*[c for c in named.columns if c != "zone_name"]), F.struct("doc_id", "feature_pos")).alias(
            "w"
        )
    )
    return winner.select("zone_name", "w.*")


def zone_catalogue(features: DataFrame) -> DataFrame:
    """The zone table: one row per zone name with borough, source position, geometry and properties."""
    latest = latest_per_name(features)
    return latest.select(
        "zone_name",
        F.col("properties")["BoroName"].alias("borough"),
        "doc_id",
        "feature_pos",
        decode_geometry(F.col("geometry_type"), F.col("coordinates_json")).alias("geometry"),
        "properties",
    )


def catalogue_issues(features: DataFrame) -> DataFrame:
    """Features the catalogue drops, supersedes or cannot use, one row per (feature, issue)."""
    name = F.col("properties")["NTAName"]
    latest = latest_per_name(features).select(
        "zone_name", F.col("doc_id").alias("w_doc"), F.col("feature_pos").alias("w_pos")
    )
    flagged = features.withColumn("zone_name", name).join(latest, "zone_name", "left")
    issues = F.array(
        F.when(name.isNull(), F.lit("missing_name")),
        F.when(
            name.isNotNull() & ((F.col("doc_id") != F.col("w_doc")) | (F.col("feature_pos") != F.col("w_pos"))),
            F.lit("superseded"),
        ),
        F.when(
            F.col("geometry_type").isNull() | ~F.col("geometry_type").isin("Polygon", "MultiPolygon"),
            F.lit("empty_geometry"),
        ),
        F.when(F.col("properties")["BoroName"].isNull(), F.lit("missing_borough")),
    )
    return flagged.select("doc_id", "feature_pos", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"))


def zone_versions(features: DataFrame, documents: DataFrame) -> DataFrame:
    """Features with the time in which they are the valid version of their zone: valid_from inclusive, valid_to exclusive.

    Versions of a zone are features of the same NTAName, in the order of
    publication, then of document and position. The first version also holds
    for all time before it and has no ``valid_from``; the last has no
    ``valid_to``. Versions replaced at the time of their own publication, and
    features without a name, are left out. Documents without a time of
    publication come before all others.
    """
    published = documents.select("doc_id", F.col("published_at").cast("timestamp_ntz").alias("published"))
    name = F.col("properties")["NTAName"]
    named = features.where(name.isNotNull()).withColumn("zone_name", name).join(published, "doc_id")
    last = named.groupBy("zone_name", "published").agg(
        F.max_by(F.struct("doc_id", "feature_pos", "geometry_type", "coordinates_json"), F.struct("doc_id", "feature_pos")).alias("version")
    )
    in_order = Window.partitionBy("zone_name").orderBy(F.col("published").asc_nulls_first())
    since = F.when(F.row_number().over(in_order) > 1, F.col("published"))
    return last.select("zone_name", since.alias("valid_from"), F.lead("published").over(in_order).alias("valid_to"), "version.*")
