"""DuckDB subqueries shared by the plans' reference queries.

The SQL implements each definition directly, without optimising for scale, so that it serves as an
independent check on the Spark plans.
"""


def _valid_points_sql(table: str, dim: int) -> str:
    is_valid = f"len(features) = {dim} AND len(list_filter(features, lambda v: isfinite(v))) = {dim}"
    return (
        f"(SELECT *, features[1] AS x, features[2] AS y FROM {table} WHERE {is_valid})"
    )


PICKUPS = _valid_points_sql("geo_points", 2)
PROFILES = _valid_points_sql("profile_points", 16)

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
_DECIMAL_PATTERN = rf"{_WHITESPACE_PATTERN}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}*"

PARSED_POINT_LINES = f"""(
    SELECT line_id, file_name, is_valid, if(is_valid, x, NULL) AS x, if(is_valid, y, NULL) AS y,
           if(is_valid, fields[3], NULL) AS grp
    FROM (
        SELECT *, string_split(regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), ',') AS fields,
               try_cast(regexp_replace(fields[1], '{_WHITESPACE_PATTERN}', '', 'g') AS DOUBLE) AS x,
               try_cast(regexp_replace(fields[2], '{_WHITESPACE_PATTERN}', '', 'g') AS DOUBLE) AS y,
               coalesce(len(fields) = 3 AND regexp_full_match(fields[1], '{_DECIMAL_PATTERN}')
                        AND regexp_full_match(fields[2], '{_DECIMAL_PATTERN}')
                        AND isfinite(x) AND isfinite(y), false) AS is_valid
        FROM point_lines))"""

PARSED_ITEM_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line, '{_WHITESPACE_PATTERN}*[+-]?[0-9]+{_WHITESPACE_PATTERN}*')
                   THEN try_cast(regexp_replace(line, '{_WHITESPACE_PATTERN}', '', 'g') AS BIGINT) END AS item
    FROM item_lines)"""

ITEMS = "(SELECT * FROM item_events WHERE item IS NOT NULL)"
ITEM_COUNTS = f"(SELECT item, count(*) AS freq FROM {ITEMS} GROUP BY item)"
FEED_COUNTS = f"(SELECT feed, item, count(*) AS freq FROM {ITEMS} WHERE feed IS NOT NULL GROUP BY feed, item)"

GROUP_COUNT_EXPRS = (
    "count(*) FILTER (grp = 'A') AS n_a, count(*) FILTER (grp = 'B') AS n_b"
)
DELTA = "coalesce(avg(sq_dist), 0)"
COST_A = "coalesce(avg(sq_dist) FILTER (grp = 'A'), 0)"
COST_B = "coalesce(avg(sq_dist) FILTER (grp = 'B'), 0)"
PHI = f"greatest({COST_A}, {COST_B})"

MEAN_ERRORS = """avg(abs(cm_estimate - freq) / freq) AS avg_cm_error,
                 avg(abs(cs_estimate - freq) / freq) AS avg_cs_error"""


def centers(center_set: str) -> str:
    return f"(SELECT cluster_idx, center FROM start_centers WHERE center_set = '{center_set}')"


def squared_distance_sql(left: str, right: str, dim: int) -> str:
    return " + ".join(
        f"({left}[{i}] - {right}[{i}]) * ({left}[{i}] - {right}[{i}])"
        for i in range(1, dim + 1)
    )


def _assigned_points_sql(points: str, key: str, dim: int, center_set: str) -> str:
    sq_dist = squared_distance_sql("features", "center", dim)
    return f"""(
        SELECT p.*, best.cluster_idx, best.sq_dist
        FROM {points} p JOIN (
            SELECT {key}, min({{'sq_dist': {sq_dist}, 'cluster_idx': cluster_idx}}) AS best
            FROM {points}, {centers(center_set)} GROUP BY {key}) USING ({key}))"""


def assigned_pickups_sql(center_set: str) -> str:
    """Return a subquery of pickups with the ``cluster_idx`` and ``sq_dist`` of their nearest centre."""
    return _assigned_points_sql(PICKUPS, "point_id", 2, center_set)


def assigned_profiles_sql(center_set: str) -> str:
    """Return a subquery of profiles with the ``cluster_idx`` and ``sq_dist`` of their nearest centre."""
    return _assigned_points_sql(PROFILES, "profile_id", 16, center_set)


def hitters(counts: str, k: int | str, by: str = "") -> str:
    """Return a subquery of a histogram's top ``k`` rows with their ``freq_rank``, including ties."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    rank_expr = f"rank() OVER ({partition_clause} ORDER BY freq DESC)"
    return (
        f"(SELECT *, {rank_expr} AS freq_rank FROM {counts} QUALIFY freq_rank <= {k})"
    )


def hashed_rows_sql(
    source: str, hash_set_expr: str, depth: int | str, width: int | str
) -> str:
    """Return a subquery that repeats each input row per sketch row, adding ``cm_bucket``, ``cs_bucket`` and ``sign``.

    Arguments are interpolated as raw SQL.
    """

    def hash_sql(family: str) -> str:
        return f"(({family}.a::HUGEINT * r.item + {family}.b) % {family}.prime + {family}.prime) % {family}.prime"

    return f"""(
        SELECT r.*, cm.row_idx, ({hash_sql("cm")} % {width})::INT AS cm_bucket, ({hash_sql("cs")} % {width})::INT AS cs_bucket,
               if({hash_sql("sg")} % 2 = 0, 1, -1) AS sign
        FROM {source} r, hash_coeffs cm, hash_coeffs cs, hash_coeffs sg
        WHERE cm.hash_set = {hash_set_expr} AND cm.row_idx < {depth} AND cm.hash_family = 'cm'
          AND cs.hash_set = cm.hash_set AND cs.row_idx = cm.row_idx AND cs.hash_family = 'cs'
          AND sg.hash_set = cm.hash_set AND sg.row_idx = cm.row_idx AND sg.hash_family = 'sign')"""


def dense_cells_sql(counts: str, hash_set_name: str, depth: int, width: int) -> str:
    """Return a subquery of all Count-Min and Count Sketch cells for a histogram, including empty cells."""
    hashed_rows = hashed_rows_sql(counts, f"'{hash_set_name}'", depth, width)
    return f"""(
        SELECT row_idx::INT AS row_idx, bucket::INT AS bucket,
               coalesce(cm, 0)::BIGINT AS cm_counter, coalesce(cs, 0)::BIGINT AS cs_counter
        FROM range({depth}) d(row_idx) CROSS JOIN range({width}) w(bucket)
        LEFT JOIN (SELECT row_idx, cm_bucket AS bucket, sum(freq) AS cm FROM {hashed_rows} GROUP BY ALL)
            USING (row_idx, bucket)
        LEFT JOIN (SELECT row_idx, cs_bucket AS bucket, sum(sign * freq) AS cs FROM {hashed_rows} GROUP BY ALL)
            USING (row_idx, bucket))"""


def sketch_estimates_sql(
    counts: str, hash_set_expr: str, depth: int | str, width: int | str, by: str = ""
) -> str:
    """Return a subquery that adds sketch estimates to a histogram. Include lookup-only items with ``freq`` 0."""
    group_keys = f"{by}, " if by else ""
    return f"""(
        SELECT {group_keys}item, freq, min(cm)::BIGINT AS cm_estimate,
               list_sort(list(cs))[count(*) // 2 + 1]::BIGINT AS cs_estimate
        FROM (SELECT *, sum(freq) OVER (PARTITION BY {group_keys}row_idx, cm_bucket) AS cm,
                     sign * sum(sign * freq) OVER (PARTITION BY {group_keys}row_idx, cs_bucket) AS cs
              FROM {hashed_rows_sql(counts, hash_set_expr, depth, width)})
        GROUP BY {group_keys}item, freq)"""
