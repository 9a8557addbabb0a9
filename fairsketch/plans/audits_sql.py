"""DuckDB reference queries for the audit plans."""

from fairsketch.plans.inputs import TRIAL_STARTS
from fairsketch.plans.inputs_sql import (
    COST_A,
    COST_B,
    DELTA,
    GROUP_COUNT_EXPRS,
    PHI,
    assigned_pickups_sql,
    assigned_profiles_sql,
    centers,
    squared_distance_sql,
)

ASSIGN_NEAREST_CENTER = f"""
SELECT profile_id, grp, cluster_idx, sqrt(sq_dist) AS distance, sq_dist FROM {assigned_profiles_sql("profile")}
"""

ASSIGN_MANY_CENTERS = f"SELECT point_id, cluster_idx, sqrt(sq_dist) AS distance FROM {assigned_pickups_sql('city_dense')}"

CENTER_SET_OBJECTIVES = " UNION ALL ".join(
    f"""SELECT '{name}' AS center_set, (SELECT count(*) FROM {centers(name)})::INT AS k,
               {DELTA} AS delta, {COST_A} AS cost_a, {COST_B} AS cost_b, {PHI} AS phi
        FROM {assigned_pickups_sql(name)}"""
    for name in ("city", "city_next", *TRIAL_STARTS)
)

GROUP_OBJECTIVE = f"""
WITH points AS {assigned_profiles_sql("profile")}
SELECT grp, count(*) AS n, avg(sq_dist) AS mean_sq_dist,
       avg(sq_dist) / nullif((SELECT avg(sq_dist) FROM points), 0) AS cost_ratio
FROM points WHERE grp IS NOT NULL GROUP BY grp
"""

CLUSTER_STATISTICS = f"""
SELECT cluster_idx, center[1] AS center_x, center[2] AS center_y, count(point_id) AS n, {GROUP_COUNT_EXPRS},
       n_b / nullif(n_a + n_b, 0) AS share_b
FROM {centers("city")} LEFT JOIN {assigned_pickups_sql("city")} USING (cluster_idx) GROUP BY cluster_idx, center
"""

CLUSTER_GROUP_MOMENTS = f"""
SELECT cluster_idx, grp, dim::INT AS dim, count(*) AS n, avg(features[dim + 1]) AS mean_coord,
       sum(count(*) * var_pop(features[dim + 1])) OVER (PARTITION BY cluster_idx, grp) AS sse
FROM {assigned_profiles_sql("profile")}, range(16) d(dim) WHERE grp IN ('A', 'B') GROUP BY cluster_idx, grp, d.dim
"""

FAIR_CLUSTER_PARAMETERS = f"""
WITH moments AS (
    SELECT cluster_idx, grp, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY grp) AS share,
           avg(x) AS x, avg(y) AS y, var_pop(x) + var_pop(y) AS spread
    FROM {assigned_pickups_sql("city")} GROUP BY cluster_idx, grp)
SELECT c.cluster_idx, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b,
       coalesce(a.share, 0) AS alpha, coalesce(b.share, 0) AS beta,
       coalesce(a.spread, 0) AS fixed_a, coalesce(b.spread, 0) AS fixed_b,
       sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS ell
FROM {centers("city")} c
LEFT JOIN moments a ON a.cluster_idx = c.cluster_idx AND a.grp = 'A'
LEFT JOIN moments b ON b.cluster_idx = c.cluster_idx AND b.grp = 'B'
"""

WORST_SERVED_POINTS = f"""
SELECT cluster_idx, grp,
       row_number() OVER (PARTITION BY cluster_idx, grp ORDER BY sq_dist DESC, point_id)::INT AS rank_no,
       point_id, sq_dist
FROM {assigned_pickups_sql("city_next")} WHERE grp IN ('A', 'B') QUALIFY rank_no <= 20
"""

DAILY_FAIRNESS_TREND = f"""
WITH points AS (SELECT *, picked_at::DATE AS day FROM {assigned_pickups_sql("city")} WHERE picked_at IS NOT NULL),
days AS (
    SELECT day AS pickup_date, count(*) AS n, {DELTA} AS delta, {COST_A} AS cost_a, {COST_B} AS cost_b, {PHI} AS phi
    FROM points GROUP BY day)
SELECT *, (SELECT {PHI} FROM points WHERE day BETWEEN pickup_date - 6 AND pickup_date) AS phi_7d FROM days
"""

CLUSTER_MIGRATION = f"""
SELECT o.cluster_idx AS old_idx, w.cluster_idx AS new_idx, o.grp, count(*) AS n,
       count(*) FILTER (w.sq_dist < o.sq_dist) AS n_closer, avg(o.sq_dist) AS old_cost, avg(w.sq_dist) AS new_cost
FROM {assigned_pickups_sql("city")} o JOIN {assigned_pickups_sql("city_next")} w USING (point_id)
WHERE o.grp IN ('A', 'B') GROUP BY ALL
"""

BUSIEST_LOCATIONS = f"""
SELECT cluster_idx, x, y, count(*) AS freq, {GROUP_COUNT_EXPRS}
FROM {assigned_pickups_sql("city")} GROUP BY cluster_idx, x, y
QUALIFY rank() OVER (PARTITION BY cluster_idx ORDER BY count(*) DESC) <= 10 AND count(*) >= 2
"""

UPSERT_CLUSTER_MOMENTS = f"""
SELECT * REPLACE (if(sse < 1e-15, 0, sse) AS sse) FROM (
    SELECT picked_at::DATE AS pickup_date, cluster_idx, grp, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           count(*) * (var_pop(x) + var_pop(y)) AS sse, max(load_no) AS last_load
    FROM {assigned_pickups_sql("city")} WHERE grp IN ('A', 'B') AND picked_at IS NOT NULL GROUP BY ALL)
"""

CLUSTER_REPORT_TEXT = f"""
WITH points AS {assigned_pickups_sql("city_next")},
overall AS (SELECT count(*) AS n, {GROUP_COUNT_EXPRS}, {DELTA} AS delta, {PHI} AS phi FROM points),
clusters AS (
    SELECT cluster_idx AS i, center, {GROUP_COUNT_EXPRS}
    FROM {centers("city_next")} LEFT JOIN points USING (cluster_idx) GROUP BY cluster_idx, center)
SELECT 1 AS line_no, printf('N = %d, NA = %d, NB = %d', n, n_a, n_b) AS line FROM overall
UNION ALL SELECT 2, printf('Delta(U,C) = %.6f', delta) FROM overall
UNION ALL SELECT 3, printf('Phi(A,B,C) = %.6f', phi) FROM overall
UNION ALL SELECT 4 + i, printf('i = %d, center = (%.6f,%.6f), NA%d = %d, NB%d = %d',
                               i, center[1], center[2], i, n_a, i, n_b)
FROM clusters
"""

CLUSTER_SILHOUETTE = f"""
WITH points AS MATERIALIZED {assigned_profiles_sql("profile")},
distances AS (
    SELECT p.profile_id, p.cluster_idx, if(p.grp IN ('A', 'B'), p.grp, 'other') AS label, q.cluster_idx AS towards,
           avg({squared_distance_sql("p.features", "q.features", 16)}) AS mean
    FROM points p LEFT JOIN points q ON p.profile_id != q.profile_id GROUP BY ALL),
scores AS (
    SELECT cluster_idx, label, min(mean) FILTER (towards = cluster_idx) AS a,
           min(mean) FILTER (towards != cluster_idx) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM distances GROUP BY profile_id, cluster_idx, label)
SELECT cluster_idx, label AS grp, count(*) AS n, avg(silhouette) AS mean_silhouette,
       count(*) FILTER (silhouette < -1e-6) AS n_misplaced, (SELECT avg(silhouette) FROM scores) AS overall_silhouette
FROM scores GROUP BY cluster_idx, label
"""
