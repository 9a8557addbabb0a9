"""DuckDB reference queries for the final results of the streaming plans."""

from fairsketch.plans.inputs_sql import (
    FEED_COUNTS,
    ITEM_COUNTS,
    ITEMS,
    PARSED_ITEM_LINES,
    assigned_pickups_sql,
    sketch_estimates_sql,
    hashed_rows_sql,
    hitters,
)

STREAM_POINT_SCORING = f"""
SELECT cluster_idx, if(grp IN ('A', 'B'), grp, 'other') AS grp, count(*) AS n,
       avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist
FROM {assigned_pickups_sql("city_next")} GROUP BY ALL
"""

STREAM_BATCH_SIZES = f"""
SELECT batch_id, min(batch_time) AS batch_time, count(*) AS n_lines, count(item) AS batch_size,
       sum(count(item)) OVER (ORDER BY batch_id)::BIGINT AS stream_length
FROM {PARSED_ITEM_LINES} GROUP BY batch_id
"""

STREAM_LENGTH = f"SELECT count(item) AS stream_length FROM {PARSED_ITEM_LINES}"

STREAM_ITEM_FREQUENCIES = f"SELECT item, freq FROM {ITEM_COUNTS}"

STREAM_DISTINCT_ITEMS = (
    f"SELECT DISTINCT feed, item FROM {ITEMS} WHERE feed IS NOT NULL"
)

_HOURLY_COUNTS = f"""(
    SELECT date_trunc('hour', sent_at) AS hour_start, item, count(*) AS freq
    FROM {ITEMS} WHERE sent_at IS NOT NULL GROUP BY ALL)"""

STREAM_HOURLY_HEAVY_HITTERS = f"""
SELECT hour_start, item, freq, freq_rank::INT AS freq_rank FROM {hitters(_HOURLY_COUNTS, 5, "hour_start")}
"""

STREAM_COUNT_MIN = f"""
SELECT feed, row_idx, cm_bucket AS bucket, sum(freq)::BIGINT AS counter
FROM {hashed_rows_sql(FEED_COUNTS, "'main'", 4, 512)} GROUP BY ALL
"""

STREAM_COUNT_SKETCH = f"""
SELECT feed, row_idx, cs_bucket AS bucket, sum(sign * freq)::BIGINT AS counter
FROM {hashed_rows_sql(FEED_COUNTS, "'main'", 5, 512)} GROUP BY ALL HAVING counter != 0
"""

STREAM_UNTIL_THRESHOLD = f"""
SELECT feed, batch_id, count(*) AS batch_size,
       sum(count(*)) OVER (PARTITION BY feed ORDER BY batch_id)::BIGINT AS stream_length
FROM {ITEMS} WHERE feed IS NOT NULL GROUP BY feed, batch_id
QUALIFY stream_length - batch_size < (SELECT (count(*) + 19) // 20 FROM item_events)
"""

SHORT_BATCH_CAPTURE = f"""
SELECT batch_id, time_bucket(INTERVAL 50 MILLISECOND, sent_at) AS batch_start, count(*) AS batch_size,
       sum(count(*)) OVER (ORDER BY batch_id, batch_start)::BIGINT AS stream_length
FROM {ITEMS} WHERE sent_at IS NOT NULL GROUP BY batch_id, batch_start
QUALIFY stream_length - batch_size < (SELECT (4 * count(*) + 4) // 5 FROM item_events)
"""

_ADMITTED_ITEMS = f"""(
    SELECT batch_id, item FROM {PARSED_ITEM_LINES} WHERE item IS NOT NULL
    QUALIFY rank() OVER (ORDER BY batch_id) - 1 < (SELECT (4 * count(*) + 4) // 5 FROM item_lines))"""

SKETCH_ACCURACY_REPORT = f"""
WITH counts AS (SELECT item, count(*) AS freq FROM {_ADMITTED_ITEMS} GROUP BY item)
SELECT item, freq, cm_estimate, cs_estimate,
       (SELECT sum(freq)::BIGINT FROM counts) AS n_processed, (SELECT count(*) FROM counts) AS n_distinct,
       count(*) OVER () AS n_hitters, avg(abs(cm_estimate - freq) / freq) OVER () AS avg_cm_error,
       avg(abs(cs_estimate - freq) / freq) OVER () AS avg_cs_error
FROM {hitters(sketch_estimates_sql("counts", "'main'", 6, 512), 10)}
"""

DISTINCT_STREAM_SUMMARY = f"""
SELECT count(*) AS n_processed, count(DISTINCT item) AS n_distinct, max(item) AS largest_item,
       count(DISTINCT batch_id) AS n_batches
FROM {_ADMITTED_ITEMS}
"""
