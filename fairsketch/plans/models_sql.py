"""DuckDB reference queries for the single-step model plans."""

from fairsketch.plans.inputs_sql import assigned_profiles_sql, centers

CLUSTER_MEANS = f"""
SELECT cluster_idx, dim::INT AS dim, count(profile_id) AS n, coalesce(avg(features[dim + 1]), center[dim + 1]) AS coord
FROM {centers("profile_dense")} LEFT JOIN {assigned_profiles_sql("profile_dense")} USING (cluster_idx), range(16) d(dim)
GROUP BY cluster_idx, center, d.dim
"""
