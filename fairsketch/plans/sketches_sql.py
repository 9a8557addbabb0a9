"""DuckDB reference queries for the sketch plans."""

from fairsketch.plans.inputs_sql import (
    FEED_COUNTS,
    ITEM_COUNTS,
    ITEMS,
    dense_cells_sql,
    sketch_estimates_sql,
    hashed_rows_sql,
)

COUNT_MIN_BUILD = f"SELECT row_idx, bucket, cm_counter AS counter FROM {dense_cells_sql(ITEM_COUNTS, 'main', 9, 2048)}"

COUNT_SKETCH_BUILD = f"SELECT row_idx, bucket, cs_counter AS counter FROM {dense_cells_sql(ITEM_COUNTS, 'main', 9, 2048)}"

_COUNTS_WITH_PROBED_ITEMS = f"""(
    SELECT item, coalesce(freq, 0) AS freq
    FROM {ITEM_COUNTS} FULL JOIN (SELECT DISTINCT item FROM item_probes WHERE item IS NOT NULL) USING (item))"""

_PROBE_ESTIMATES = f"""item_probes LEFT JOIN {sketch_estimates_sql(_COUNTS_WITH_PROBED_ITEMS, "'main'", 6, 4096)} USING (item)"""

COUNT_MIN_ESTIMATE = (
    f"SELECT DISTINCT probe_id, item, cm_estimate AS estimate FROM {_PROBE_ESTIMATES}"
)

COUNT_SKETCH_ESTIMATE = (
    f"SELECT DISTINCT probe_id, item, cs_estimate AS estimate FROM {_PROBE_ESTIMATES}"
)

MERGE_FEED_SKETCHES = f"""
SELECT cells.*, coalesce(n_feeds, 0) AS n_feeds
FROM {dense_cells_sql(ITEM_COUNTS, "main", 7, 1024)} cells LEFT JOIN (
    SELECT row_idx, cm_bucket AS bucket, count(DISTINCT [feed]) AS n_feeds
    FROM {hashed_rows_sql(ITEMS, "'main'", 7, 1024)} GROUP BY ALL) USING (row_idx, bucket)
"""

COUNT_MIN_AS_OF_BATCH = f"""
SELECT probe_id, if(item IS NULL, NULL, min(reading)) AS estimate FROM (
    SELECT p.probe_id, p.item, p.row_idx,
           count(e.item) FILTER (p.batch_id IS NULL OR e.batch_id <= p.batch_id) AS reading
    FROM {hashed_rows_sql("(SELECT DISTINCT * FROM item_probes)", "'main'", 4, 1024)} p
    LEFT JOIN {hashed_rows_sql(ITEMS, "'main'", 4, 1024)} e USING (row_idx, cm_bucket) GROUP BY ALL)
GROUP BY probe_id, item
"""

_FREQUENCY_CHANGES = f"""(
    SELECT item, count(*) FILTER (late) - count(*) FILTER (NOT late) AS freq
    FROM (SELECT item, sent_at >= TIMESTAMP '2031-05-06 12:00:00' AS late FROM {ITEMS} WHERE sent_at IS NOT NULL)
    GROUP BY item)"""

HEAVY_CHANGERS = f"""
SELECT item, cs_estimate AS est_change, freq AS true_change
FROM {sketch_estimates_sql(_FREQUENCY_CHANGES, "'wide'", 7, 8192)} QUALIFY rank() OVER (ORDER BY abs(cs_estimate) DESC) <= 50
"""

FEED_JOIN_SIZE_ESTIMATE = f"""
WITH counts AS {FEED_COUNTS},
located AS {hashed_rows_sql("counts", "'wide'", 5, 2048)},
cm AS (SELECT feed, row_idx, cm_bucket AS bucket, sum(freq) AS counter FROM located GROUP BY ALL),
cs AS (SELECT feed, row_idx, cs_bucket AS bucket, sum(sign * freq) AS counter FROM located GROUP BY ALL),
feeds AS (SELECT DISTINCT feed FROM counts),
products AS (
    SELECT f1.feed AS feed_1, f2.feed AS feed_2,
           (SELECT coalesce(sum(l.freq * r.freq), 0) FROM counts l JOIN counts r USING (item)
            WHERE l.feed = f1.feed AND r.feed = f2.feed) AS exact,
           (SELECT coalesce(sum(l.counter * r.counter), 0) FROM cm l JOIN cm r USING (row_idx, bucket)
            WHERE l.feed = f1.feed AND r.feed = f2.feed AND row_idx = t.i) AS by_cm,
           (SELECT coalesce(sum(l.counter * r.counter), 0) FROM cs l JOIN cs r USING (row_idx, bucket)
            WHERE l.feed = f1.feed AND r.feed = f2.feed AND row_idx = t.i) AS by_cs
    FROM feeds f1 JOIN feeds f2 ON f1.feed <= f2.feed, range(5) t(i))
SELECT feed_1, feed_2, min(exact)::BIGINT AS exact_size, min(by_cm)::BIGINT AS cm_estimate,
       list_sort(list(by_cs))[3]::BIGINT AS cs_estimate
FROM products GROUP BY feed_1, feed_2
"""
