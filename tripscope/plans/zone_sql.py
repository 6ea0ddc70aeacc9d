"""DuckDB SQL restating the zone and region questions, used to test the Spark jobs.

Features are read with DuckDB's JSON functions; containment is a range
join of trips to an edge table with ``HAVING count(*) % 2 = 1``, the same
crossing rule the Spark join applies per grid cell.
"""

from __future__ import annotations

from tripscope.config import DEFAULT_BOROUGH
from tripscope.plans.trip_sql import STORED_TRIPS

FEATURES = """
SELECT doc_id, (generate_subscripts(feats, 1) - 1)::INTEGER AS feature_pos, unnest(feats) AS f
FROM (SELECT doc_id, CAST(json_extract(body, '$.features') AS JSON[]) AS feats FROM zone_documents)
"""

FEATURE_FIELDS = f"""
SELECT doc_id, feature_pos,
  json_extract_string(f, '$.geometry.type') AS geometry_type,
  json_extract(f, '$.geometry.coordinates') AS coords,
  json_extract_string(f, '$.properties.NTAName') AS zone_name,
  json_extract_string(f, '$.properties.BoroName') AS borough
FROM ({FEATURES})
"""

BOROUGH_ZONES = f"""
SELECT doc_id, feature_pos, zone_name FROM ({FEATURE_FIELDS}) WHERE borough = '{DEFAULT_BOROUGH}'
"""

LATEST_ZONE_PER_NAME = f"""
SELECT zone_name, doc_id, feature_pos FROM ({FEATURE_FIELDS}) WHERE zone_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY doc_id DESC, feature_pos DESC) = 1
"""

ZONE_CATALOGUE_CHECK = f"""
WITH f AS ({FEATURE_FIELDS}),
latest AS ({LATEST_ZONE_PER_NAME})
SELECT doc_id, feature_pos, 'missing_name' AS issue FROM f WHERE zone_name IS NULL
UNION ALL
SELECT f.doc_id, f.feature_pos, 'superseded' FROM f JOIN latest l ON f.zone_name = l.zone_name
  WHERE f.doc_id <> l.doc_id OR f.feature_pos <> l.feature_pos
UNION ALL
SELECT doc_id, feature_pos, 'empty_geometry' FROM f
  WHERE geometry_type IS NULL OR geometry_type NOT IN ('Polygon', 'MultiPolygon')
UNION ALL
SELECT doc_id, feature_pos, 'missing_borough' FROM f WHERE borough IS NULL
"""


def _zones(where: str = "TRUE") -> str:
    return f"""
SELECT * FROM ({FEATURE_FIELDS}) WHERE zone_name IS NOT NULL AND {where}
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY doc_id DESC, feature_pos DESC) = 1
"""


def _edges(zones_sql: str, keys: str = "zone_name") -> str:
    return f"""
WITH z AS ({zones_sql}),
polys AS (
  SELECT {keys}, 0 AS part_no, CAST(coords AS DOUBLE[][][]) AS rings FROM z WHERE geometry_type = 'Polygon'
  UNION ALL
  SELECT {keys}, (generate_subscripts(m, 1) - 1) AS part_no, unnest(m) AS rings
  FROM (SELECT {keys}, CAST(coords AS DOUBLE[][][][]) AS m FROM z WHERE geometry_type = 'MultiPolygon')),
rings AS (SELECT {keys}, part_no, unnest(rings) AS ring FROM polys),
verts AS (SELECT {keys}, part_no, len(ring) AS n, generate_subscripts(ring, 1) AS i, ring FROM rings),
edges AS (
  SELECT {keys}, part_no, ring[i][1] AS ax, ring[i][2] AS ay,
    ring[(i % n) + 1][1] AS bx, ring[(i % n) + 1][2] AS b_y
  FROM verts WHERE n > 1)
SELECT {keys}, part_no,
  CASE WHEN ay <= b_y THEN ax ELSE bx END AS x1, least(ay, b_y) AS y1,
  CASE WHEN ay <= b_y THEN bx ELSE ax END AS x2, greatest(ay, b_y) AS y2
FROM edges WHERE ay <> b_y
"""


def _pairs(trips_sql: str, edges_sql: str, keys: str = "zone_name") -> str:
    return f"""
SELECT t.tid, {', '.join('e.' + k.strip() for k in keys.split(','))}, e.part_no
FROM ({trips_sql}) t JOIN ({edges_sql}) e ON e.y1 <= t.lat AND t.lat < e.y2
WHERE (t.lon - e.x1) * (e.y2 - e.y1) < (e.x2 - e.x1) * (t.lat - e.y1)
GROUP BY ALL HAVING count(*) % 2 = 1
"""


_TRIPS = f"SELECT row_number() OVER () AS tid, * FROM ({STORED_TRIPS})"
_ALL_ZONES = _zones()
_PAIRS = _pairs(_TRIPS, _edges(_ALL_ZONES))

PICKUPS_PER_ZONE = f"""
WITH z AS ({_ALL_ZONES}), p AS ({_PAIRS})
SELECT z.zone_name, z.borough, count(p.tid)::BIGINT AS pickups
FROM z LEFT JOIN p ON p.zone_name = z.zone_name GROUP BY z.zone_name, z.borough
"""

TOP_ZONES = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY pickups DESC, zone_name))::INTEGER AS rank, zone_name, pickups
  FROM ({PICKUPS_PER_ZONE})) WHERE rank <= 3
"""

_BOROUGH_ZONES = _zones(f"borough = '{DEFAULT_BOROUGH}'")

BUSIEST_ZONES = f"""
WITH z AS ({_BOROUGH_ZONES}), p AS ({_pairs(_TRIPS, _edges(_BOROUGH_ZONES))}),
c AS (SELECT z.zone_name, count(p.tid)::BIGINT AS pickups FROM z LEFT JOIN p ON p.zone_name = z.zone_name
      GROUP BY z.zone_name)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY pickups DESC, zone_name))::INTEGER AS rank, zone_name, pickups FROM c)
WHERE rank <= 3
"""

BUSIEST_ZONES_PER_BOROUGH = f"""
SELECT borough, rank, zone_name, pickups FROM (
  SELECT borough, (row_number() OVER (PARTITION BY borough ORDER BY pickups DESC, zone_name))::INTEGER AS rank,
    zone_name, pickups
  FROM ({PICKUPS_PER_ZONE}) WHERE borough IS NOT NULL) WHERE rank <= 3
"""

ZONE_HOUR_PICKUPS = f"""
WITH t AS ({_TRIPS}), p AS ({_PAIRS})
SELECT p.zone_name, t.dropoff_hour, count(*)::BIGINT AS pickups FROM p JOIN t ON t.tid = p.tid GROUP BY 1, 2
"""

ZONE_PEAK_HOURS = f"""
SELECT zone_name, dropoff_hour, pickups FROM ({ZONE_HOUR_PICKUPS})
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY pickups DESC, dropoff_hour) = 1
"""

PEAK_HOUR_ZONE_PICKUPS = f"""
WITH t AS ({_TRIPS}), p AS ({_PAIRS}), z AS ({_ALL_ZONES}),
hours AS (SELECT dropoff_hour FROM (
  SELECT dropoff_hour, row_number() OVER (ORDER BY count(*) DESC, dropoff_hour) AS r FROM t GROUP BY dropoff_hour)
  WHERE r <= 3)
SELECT z.zone_name, count(t.tid)::BIGINT AS pickups
FROM z LEFT JOIN (p JOIN t ON t.tid = p.tid AND t.dropoff_hour IN (SELECT dropoff_hour FROM hours))
  ON p.zone_name = z.zone_name
GROUP BY z.zone_name
"""

ZONES_BY_PASSENGERS = f"""
WITH t AS ({_TRIPS}), p AS ({_PAIRS}), z AS ({_ALL_ZONES}),
s AS (SELECT z.zone_name, COALESCE(sum(t.passenger_count), 0)::BIGINT AS passengers
      FROM z LEFT JOIN (p JOIN t ON t.tid = p.tid) ON p.zone_name = z.zone_name GROUP BY z.zone_name)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY passengers DESC, zone_name))::INTEGER AS rank, zone_name, passengers FROM s)
WHERE rank <= 3
"""

BOROUGH_PICKUP_COUNTS = f"""
WITH p AS ({_PAIRS}), z AS ({_ALL_ZONES})
SELECT z.borough, count(DISTINCT p.tid)::BIGINT AS trips
FROM p JOIN z ON z.zone_name = p.zone_name WHERE z.borough IS NOT NULL GROUP BY z.borough
"""

_REGION_VERTICES = "SELECT DISTINCT region_id, region_name, vertex_no, lon, lat FROM region_vertices"

REGION_POLYGONS = f"""
WITH v AS ({_REGION_VERTICES}),
r AS (SELECT region_id, min(region_name) AS region_name,
        list(struct_pack(lon := lon, lat := lat) ORDER BY vertex_no) AS ring FROM v GROUP BY region_id)
SELECT region_id, region_name,
  CASE WHEN len(ring) > 0 AND ring[len(ring)] <> ring[1] THEN list_append(ring, ring[1]) ELSE ring END AS ring
FROM r
"""

_REGION_EDGES = f"""
WITH r AS ({REGION_POLYGONS}),
verts AS (SELECT region_id, region_name, len(ring) AS n, generate_subscripts(ring, 1) AS i, ring FROM r),
edges AS (
  SELECT region_id, region_name, 0 AS part_no, ring[i].lon AS ax, ring[i].lat AS ay,
    ring[(i % n) + 1].lon AS bx, ring[(i % n) + 1].lat AS b_y FROM verts WHERE n > 1)
SELECT region_id, region_name, part_no,
  CASE WHEN ay <= b_y THEN ax ELSE bx END AS x1, least(ay, b_y) AS y1,
  CASE WHEN ay <= b_y THEN bx ELSE ax END AS x2, greatest(ay, b_y) AS y2
FROM edges WHERE ay <> b_y
"""

PICKUPS_PER_REGION = f"""
WITH r AS ({REGION_POLYGONS}), p AS ({_pairs(_TRIPS, _REGION_EDGES, 'region_id, region_name')})
SELECT r.region_id, r.region_name, count(p.tid)::BIGINT AS pickups
FROM r LEFT JOIN p ON p.region_id = r.region_id GROUP BY r.region_id, r.region_name
"""
