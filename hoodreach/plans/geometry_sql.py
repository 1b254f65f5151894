"""DuckDB SQL builders for geometry, node snapping and shortest paths, using the default settings.

The ``*_SQL`` constants next to the geometry and routing jobs are composed from these fragments. They are naive
reference implementations, without grids, partitioning or overlays, that the tests compare the jobs against.
"""

import re

from hoodreach.settings import DEFAULTS


def project_to_metres(query: str) -> str:
    """Wrap a query to project its ``x`` and ``y`` columns from degrees to planar metres."""
    for step in DEFAULTS.plane.from_degrees:
        x, y = (
            re.sub(
                r"([\d.]+(?:e-?\d+)?)D", r"'\1'::DOUBLE", formula.format(x="x", y="y")
            )
            for formula in step
        )
        query = f"SELECT * REPLACE ({x} AS x, {y} AS y) FROM ({query})"
    return query


def select_projected_points(table: str, key: str) -> str:
    """Return SQL selecting ``key`` and projected ``x`` and ``y`` for rows with a finite ``lat`` and ``lon``."""
    return project_to_metres(
        f"SELECT {key}, lon AS x, lat AS y FROM {table} WHERE isfinite(lat) AND isfinite(lon)"
    )


def select_segments(table: str, key: str) -> str:
    """Return SQL selecting ring segments, each with its fan triangle's signed ``area`` and centroid ``x``, ``y``."""
    vertices_sql = f"""
        SELECT {key}, p, r, generate_subscripts(ring, 1) AS i, unnest(ring, recursive := true) FROM (
            SELECT {key}, p, generate_subscripts(polygon, 1) AS r, unnest(polygon) AS ring FROM (
                SELECT {key}, generate_subscripts(shape, 1) AS p, unnest(shape) AS polygon FROM {table}))"""
    triangles_sql = f"""
        SELECT {key}, p, r, [x, y] AS a, first([x, y]) OVER along AS o, coalesce(lead([x, y]) OVER along, o) AS b
        FROM ({project_to_metres(vertices_sql)}) WINDOW along AS (PARTITION BY {key}, p, r ORDER BY i)"""
    return f"""
        SELECT {key}, list_sort([a, b]) AS ends, list_distance(a, b) AS length,
               (o[1] + a[1] + b[1]) / 3 AS x, (o[2] + a[2] + b[2]) / 3 AS y,
               if(r = 1, 1, -1) * sign(sum(triangle) OVER (PARTITION BY {key}, p, r)) * triangle AS area
        FROM (SELECT *, ((a[1] - o[1]) * (b[2] - o[2]) - (b[1] - o[1]) * (a[2] - o[2])) / 2 AS triangle
              FROM ({triangles_sql}) WHERE a != b)"""


def snapped(points_sql: str, key: str) -> str:
    """Return SQL selecting ``key`` and the nearest ``node_id`` for points with a node within the snap distance."""
    snap_m = DEFAULTS.snap_m
    return f"""
        SELECT {key}, arg_min(node_id, (list_distance([p.x, p.y], [n.x, n.y]), node_id)) AS node_id
        FROM ({points_sql}) AS p JOIN walk_nodes AS n ON n.x BETWEEN p.x - {snap_m} AND p.x + {snap_m}
        WHERE (p.x - n.x) ** 2 + (p.y - n.y) ** 2 <= {snap_m} ** 2 GROUP BY ALL"""


def walks(origins_sql: str, destinations_sql: str, is_open: str = "walkable") -> str:
    """Return SQL for shortest-path ``distance_m`` and ``time_s`` between two snapped point sets, by edge relaxation."""
    return f"""
        WITH RECURSIVE doors AS ({destinations_sql}),
        costs(door, node_id, metres, seconds) USING KEY (door, node_id) AS (
            SELECT DISTINCT node_id, node_id, 0::BIGINT, 0::BIGINT FROM doors
            UNION ALL (
            SELECT DISTINCT ON (news.door, src) news.door, src, news.metres + length_m AS m, news.seconds + time_s AS s
            FROM costs AS news JOIN walk_edges ON dst = news.node_id AND {is_open} AND length_m >= 0 AND time_s >= 0
            LEFT JOIN recurring.costs AS known ON known.door = news.door AND known.node_id = src
            WHERE known.metres IS NULL OR m < known.metres OR m = known.metres AND s < known.seconds
            ORDER BY m, s))
        SELECT origins.* EXCLUDE (node_id), doors.* EXCLUDE (node_id), metres AS distance_m, seconds AS time_s
        FROM ({origins_sql}) AS origins JOIN costs USING (node_id) JOIN doors ON doors.node_id = door"""


_CENTROIDS = f"""
    SELECT dbuid, sum(area * x) / sum(area) AS x, sum(area * y) / sum(area) AS y
    FROM ({select_segments("census_blocks", "dbuid")}) GROUP BY dbuid HAVING sum(area) > 1e-12 * sum(abs(area))"""

SNAPPED_BLOCKS = snapped(_CENTROIDS, "dbuid")
SNAPPED_FACILITIES = snapped(select_projected_points("facilities", "mh_id"), "mh_id")
