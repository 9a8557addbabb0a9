"""DuckDB reference queries for the exact frequency plans."""

from fairsketch.plans.inputs_sql import FEED_COUNTS, ITEM_COUNTS, ITEMS, hitters

ITEM_FREQUENCIES = f"SELECT item, freq, rank() OVER (ORDER BY freq DESC) AS freq_rank FROM {ITEM_COUNTS}"

FEED_SUMMARY = """
SELECT feed, count(item) AS n_items, count(*) - count(item) AS n_unreadable, count(DISTINCT item) AS n_distinct,
       max(item) AS largest_item, nullif(max(freq), 0) AS top_freq
FROM (SELECT *, count(item) OVER (PARTITION BY feed, item) AS freq FROM item_events) GROUP BY feed
"""

KTH_FREQUENCY = f"""
WITH listed AS (SELECT *, row_number() OVER (ORDER BY freq DESC) AS place FROM {ITEM_COUNTS}),
cuts AS (
    SELECT k, min(freq) AS kth_freq
    FROM unnest([1, 10, 100, 1000, 10000, 100000, 1000000]) t(k) JOIN listed ON place <= k GROUP BY k)
SELECT k, kth_freq, count(*) AS n_hitters, sum(freq) / (SELECT sum(freq) FROM listed) AS coverage
FROM cuts JOIN listed ON freq >= kth_freq GROUP BY k, kth_freq
"""

TOP_K_HEAVY_HITTERS = f"SELECT feed, item, freq, freq_rank::INT AS freq_rank FROM {hitters(FEED_COUNTS, 10, 'feed')}"

UNSEEN_ITEMS = f"""
SELECT item, count(*) AS freq, min(batch_id) AS first_batch_id
FROM {ITEMS} WHERE item NOT IN (SELECT item FROM item_history) GROUP BY item
"""

UPSERT_ITEM_HISTORY = f"""
SELECT item, sum(freq)::BIGINT AS freq, max(last_seen) AS last_seen,
       if(min(outcome) = max(outcome), min(outcome), 'updated') AS outcome
FROM (SELECT item, freq, last_seen, 'unchanged' AS outcome FROM item_history
      UNION ALL SELECT item, 1, sent_at, 'inserted' FROM {ITEMS})
GROUP BY item
"""

DISTINCT_GROWTH = f"""
SELECT *, sum(n_new) OVER (ORDER BY batch_id)::BIGINT AS n_seen,
       (SELECT max(item) FROM {ITEMS} i WHERE i.batch_id <= b.batch_id) AS largest_item
FROM (SELECT batch_id, count(*) AS batch_size, count(DISTINCT item) AS n_distinct,
             count(DISTINCT item) FILTER (batch_id = first_batch) AS n_new
      FROM (SELECT *, min(batch_id) OVER (PARTITION BY item) AS first_batch FROM {ITEMS}) GROUP BY batch_id) b
"""
