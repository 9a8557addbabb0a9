"""DuckDB SQL equivalents of the accuracy plans."""

from fairsketch.plans.inputs_sql import (
    FEED_COUNTS,
    ITEM_COUNTS,
    ITEMS,
    MEAN_ERRORS,
    sketch_estimates_sql,
    hitters,
)

HEAVY_HITTER_LISTING = f"""
SELECT feed, item, freq, cm_estimate, cs_estimate,
       abs(cm_estimate - freq) / freq AS cm_error, abs(cs_estimate - freq) / freq AS cs_error
FROM {hitters(sketch_estimates_sql(FEED_COUNTS, "'main'", 5, 256, "feed"), 10, "feed")}
"""

_COUNTS_BY_SHAPE = f"(SELECT * FROM {ITEM_COUNTS}, unnest([3, 6, 9]) depths(d), unnest([64, 512, 4096]) widths(w))"

SKETCH_SIZE_SWEEP = f"""
SELECT d, w, k, count(*) AS n_hitters, {MEAN_ERRORS}
FROM {hitters(sketch_estimates_sql(_COUNTS_BY_SHAPE, "'main'", "r.d", "r.w", "d, w"), 100, "d, w")}
JOIN unnest([10, 100]) t(k) ON freq_rank <= k GROUP BY d, w, k
"""

_COUNTS_BY_SET = (
    f"(SELECT * FROM {ITEM_COUNTS}, (SELECT DISTINCT hash_set, prime FROM hash_coeffs))"
)

SKETCH_ERROR_BY_HASH_SET = f"""
SELECT hash_set, prime, {MEAN_ERRORS},
       max(abs(cm_estimate - freq) / freq) AS max_cm_error, max(abs(cs_estimate - freq) / freq) AS max_cs_error
FROM {hitters(sketch_estimates_sql(_COUNTS_BY_SET, "r.hash_set", 5, 16384, "hash_set, prime"), 100, "hash_set")}
GROUP BY hash_set, prime
"""

SKETCH_ERROR_BY_FREQUENCY = f"""
SELECT length(freq::VARCHAR)::INT AS band, count(*) AS n_items, {MEAN_ERRORS},
       count(*) FILTER (cm_estimate = freq) AS n_cm_exact, count(*) FILTER (cs_estimate < freq) AS n_cs_under
FROM {sketch_estimates_sql(ITEM_COUNTS, "'main'", 7, 4096)} GROUP BY band
"""

SKETCH_ERROR_BY_THRESHOLD = f"""
WITH placed AS (SELECT item, rank() OVER (ORDER BY batch_id) - 1 AS earlier, count(*) OVER () AS total FROM {ITEMS}),
counts AS (
    SELECT pct, item, count(*) AS freq
    FROM placed JOIN unnest([20, 40, 60, 80, 100]) t(pct) ON 100 * earlier < pct * total GROUP BY pct, item)
SELECT * FROM (SELECT pct, sum(freq)::BIGINT AS n_processed, count(*) AS n_distinct FROM counts GROUP BY pct)
JOIN (SELECT pct, count(*) AS n_hitters, {MEAN_ERRORS}
      FROM {hitters(sketch_estimates_sql("counts", "'main'", 5, 512, "pct"), 30, "pct")} GROUP BY pct) USING (pct)
"""

SKETCH_TOP_K_RECALL = f"""
WITH ranks AS (
    SELECT rank() OVER (ORDER BY freq DESC) AS truth, rank() OVER (ORDER BY cm_estimate DESC) AS cm,
           rank() OVER (ORDER BY cs_estimate DESC) AS cs
    FROM {sketch_estimates_sql(ITEM_COUNTS, "'wide'", 7, 4096)})
SELECT sketch, k, count(*) FILTER (truth <= k) AS n_true, count(*) FILTER (reported <= k) AS n_reported,
       count(*) FILTER (truth <= k AND reported <= k) AS n_both,
       n_both / n_reported AS hit_precision, n_both / n_true AS hit_recall
FROM (SELECT 'cm' AS sketch, truth, cm AS reported FROM ranks UNION ALL SELECT 'cs', truth, cs FROM ranks),
     unnest([10, 100, 1000]) t(k)
GROUP BY sketch, k
"""

RESIDUE_COLLISIONS = f"""
WITH counts AS (SELECT *, ((item % 8191 + 8191) % 8191)::INT AS residue FROM {ITEM_COUNTS})
SELECT h.item, h.freq, h.residue, count(o.item) AS n_colliding, coalesce(sum(o.freq), 0)::BIGINT AS colliding_freq,
       colliding_freq / h.freq AS error_floor
FROM {hitters("counts", 100)} h LEFT JOIN counts o ON o.residue = h.residue AND o.item != h.item
GROUP BY h.item, h.freq, h.residue
"""
