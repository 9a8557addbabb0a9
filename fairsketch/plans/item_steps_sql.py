"""DuckDB reference queries for the individual steps of the frequency pipeline."""

from fairsketch.plans.inputs_sql import (
    ITEM_COUNTS,
    ITEMS,
    MEAN_ERRORS,
    PARSED_ITEM_LINES,
    sketch_estimates_sql,
    hashed_rows_sql,
    hitters,
)

_ITEM_ESTIMATES = sketch_estimates_sql(ITEM_COUNTS, "'main'", 6, 512)
_HASHED_ITEMS = hashed_rows_sql(ITEM_COUNTS, "'main'", 4, 512)

PARSE_ITEMS = (
    f"SELECT line_id, batch_id, item FROM {PARSED_ITEM_LINES} WHERE item IS NOT NULL"
)

DISTINCT_COUNT = "SELECT count(DISTINCT item) AS n_distinct FROM item_events"

LARGEST_ITEM = "SELECT max(item) AS largest_item FROM item_events"

SORT_BY_FREQUENCY = f"SELECT item, freq FROM {ITEM_COUNTS} ORDER BY freq DESC, item"

BATCH_DISTINCT_ITEMS = f"SELECT DISTINCT batch_id, item FROM {ITEMS}"

UNION_DISTINCT_ITEMS = f"SELECT item FROM item_history UNION SELECT item FROM {ITEMS}"

BUCKET_HASH = f"SELECT item, row_idx, cm_bucket AS bucket FROM {_HASHED_ITEMS}"

SIGN_HASH = f"SELECT item, row_idx, cs_bucket AS bucket, sign FROM {_HASHED_ITEMS}"

RELATIVE_ERROR = f"""
SELECT *, abs(cm_estimate - freq) / freq AS cm_error, abs(cs_estimate - freq) / freq AS cs_error FROM {_ITEM_ESTIMATES}
"""

SKETCH_AVERAGE_ERROR = (
    f"SELECT count(*) AS n_hitters, {MEAN_ERRORS} FROM {hitters(_ITEM_ESTIMATES, 30)}"
)
