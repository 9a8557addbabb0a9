"""DuckDB reference queries for the individual clustering steps."""

from fairsketch.plans.inputs_sql import (
    COST_A,
    COST_B,
    DELTA,
    GROUP_COUNT_EXPRS,
    PARSED_POINT_LINES,
    PHI,
    PICKUPS,
    PROFILES,
    assigned_pickups_sql,
    assigned_profiles_sql,
    centers,
)

PARSE_POINTS = f"SELECT line_id, x, y, grp FROM {PARSED_POINT_LINES} WHERE is_valid"

PROJECT_FEATURES = f"SELECT point_id, x, y FROM {PICKUPS}"

FILTER_GROUP = f"SELECT point_id, x, y FROM {PICKUPS} WHERE grp = 'B'"

GROUP_COUNTS = f"SELECT count(*) AS n, {GROUP_COUNT_EXPRS} FROM {PICKUPS}"

STANDARD_OBJECTIVE = (
    f"SELECT count(*) AS n, {DELTA} AS delta FROM {assigned_profiles_sql('profile')}"
)

FAIR_OBJECTIVE = f"SELECT {COST_A} AS cost_a, {COST_B} AS cost_b, {PHI} AS phi FROM {assigned_profiles_sql('profile')}"

CARRY_EMPTY_CENTERS = f"""
SELECT cluster_idx, coalesce(avg(x), center[1]) AS center_x, coalesce(avg(y), center[2]) AS center_y,
       count(point_id) = 0 AS carried
FROM {centers("city")} LEFT JOIN {assigned_pickups_sql("city")} USING (cluster_idx) GROUP BY cluster_idx, center
"""

EUCLIDEAN_DISTANCE = f"""
SELECT point_id, grp, sqrt((x - favg(x) OVER own) ** 2 + (y - favg(y) OVER own) ** 2) AS distance
FROM {PICKUPS} WHERE grp IN ('A', 'B') WINDOW own AS (PARTITION BY grp)
"""

SQUARED_DISTANCE = f"""
SELECT profile_id, grp, sum(gap * gap) AS sq_dist FROM (
    SELECT profile_id, grp, features[i] - avg(features[i]) OVER (PARTITION BY grp, i) AS gap
    FROM {PROFILES}, range(1, 17) t(i) WHERE grp IN ('A', 'B'))
GROUP BY profile_id, grp
"""

INTERPOLATE_VECTORS = f"""
WITH means AS (SELECT cluster_idx, grp, avg(x) AS x, avg(y) AS y FROM {assigned_pickups_sql("city")} GROUP BY ALL)
SELECT cluster_idx, pct, (a.x * (100 - pct) + b.x * pct) / 100 AS x, (a.y * (100 - pct) + b.y * pct) / 100 AS y
FROM means a JOIN means b USING (cluster_idx), unnest([0, 25, 50, 75, 100]) t(pct)
WHERE a.grp = 'A' AND b.grp = 'B'
"""
