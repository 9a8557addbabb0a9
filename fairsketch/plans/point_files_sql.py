"""DuckDB reference queries for the point file plans."""

from fairsketch.plans.inputs_sql import GROUP_COUNT_EXPRS, PARSED_POINT_LINES, PICKUPS

POINT_FILE_PROFILE = f"""
SELECT file_name, count(*) AS n_lines, count(x) AS n, {GROUP_COUNT_EXPRS},
       count(DISTINCT (x, y)) FILTER (is_valid) AS n_places,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM {PARSED_POINT_LINES} GROUP BY file_name
"""

SPLIT_POINTS_BY_GROUP = f"SELECT grp, x, y FROM {PICKUPS} WHERE grp IN ('A', 'B')"
