"""Test that every plan with a reference SQL query returns the same rows as that query."""

import pytest

from fairsketch.plans import (
    accuracy,
    accuracy_sql,
    audits,
    audits_sql,
    frequencies,
    frequencies_sql,
    item_steps,
    item_steps_sql,
    models,
    models_sql,
    point_files,
    point_files_sql,
    point_steps,
    point_steps_sql,
    sketches,
    sketches_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_PLAN = {
    point_files.point_file_profile: point_files_sql.POINT_FILE_PROFILE,
    point_files.split_points_by_group: point_files_sql.SPLIT_POINTS_BY_GROUP,
    audits.assign_nearest_center: audits_sql.ASSIGN_NEAREST_CENTER,
    audits.assign_many_centers: audits_sql.ASSIGN_MANY_CENTERS,
    audits.center_set_objectives: audits_sql.CENTER_SET_OBJECTIVES,
    audits.group_objective: audits_sql.GROUP_OBJECTIVE,
    audits.cluster_statistics: audits_sql.CLUSTER_STATISTICS,
    audits.cluster_group_moments: audits_sql.CLUSTER_GROUP_MOMENTS,
    audits.fair_cluster_parameters: audits_sql.FAIR_CLUSTER_PARAMETERS,
    audits.worst_served_points: audits_sql.WORST_SERVED_POINTS,
    audits.daily_fairness_trend: audits_sql.DAILY_FAIRNESS_TREND,
    audits.cluster_migration: audits_sql.CLUSTER_MIGRATION,
    audits.busiest_locations: audits_sql.BUSIEST_LOCATIONS,
    audits.upsert_cluster_moments: audits_sql.UPSERT_CLUSTER_MOMENTS,
    audits.cluster_silhouette: audits_sql.CLUSTER_SILHOUETTE,
    audits.cluster_report_text: audits_sql.CLUSTER_REPORT_TEXT,
    models.cluster_means: models_sql.CLUSTER_MEANS,
    frequencies.item_frequencies: frequencies_sql.ITEM_FREQUENCIES,
    frequencies.feed_summary: frequencies_sql.FEED_SUMMARY,
    frequencies.kth_frequency: frequencies_sql.KTH_FREQUENCY,
    frequencies.top_k_heavy_hitters: frequencies_sql.TOP_K_HEAVY_HITTERS,
    frequencies.unseen_items: frequencies_sql.UNSEEN_ITEMS,
    frequencies.upsert_item_history: frequencies_sql.UPSERT_ITEM_HISTORY,
    frequencies.distinct_growth: frequencies_sql.DISTINCT_GROWTH,
    sketches.count_min_build: sketches_sql.COUNT_MIN_BUILD,
    sketches.count_sketch_build: sketches_sql.COUNT_SKETCH_BUILD,
    sketches.count_min_estimate: sketches_sql.COUNT_MIN_ESTIMATE,
    sketches.count_sketch_estimate: sketches_sql.COUNT_SKETCH_ESTIMATE,
    sketches.merge_feed_sketches: sketches_sql.MERGE_FEED_SKETCHES,
    sketches.count_min_as_of_batch: sketches_sql.COUNT_MIN_AS_OF_BATCH,
    sketches.heavy_changers: sketches_sql.HEAVY_CHANGERS,
    sketches.feed_join_size_estimate: sketches_sql.FEED_JOIN_SIZE_ESTIMATE,
    accuracy.heavy_hitter_listing: accuracy_sql.HEAVY_HITTER_LISTING,
    accuracy.sketch_size_sweep: accuracy_sql.SKETCH_SIZE_SWEEP,
    accuracy.sketch_error_by_hash_set: accuracy_sql.SKETCH_ERROR_BY_HASH_SET,
    accuracy.sketch_error_by_frequency: accuracy_sql.SKETCH_ERROR_BY_FREQUENCY,
    accuracy.sketch_error_by_threshold: accuracy_sql.SKETCH_ERROR_BY_THRESHOLD,
    accuracy.sketch_top_k_recall: accuracy_sql.SKETCH_TOP_K_RECALL,
    accuracy.residue_collisions: accuracy_sql.RESIDUE_COLLISIONS,
    streams.stream_point_scoring: streams_sql.STREAM_POINT_SCORING,
    streams.stream_batch_sizes: streams_sql.STREAM_BATCH_SIZES,
    streams.stream_length: streams_sql.STREAM_LENGTH,
    streams.stream_item_frequencies: streams_sql.STREAM_ITEM_FREQUENCIES,
    streams.stream_distinct_items: streams_sql.STREAM_DISTINCT_ITEMS,
    streams.stream_hourly_heavy_hitters: streams_sql.STREAM_HOURLY_HEAVY_HITTERS,
    streams.stream_count_min: streams_sql.STREAM_COUNT_MIN,
    streams.stream_count_sketch: streams_sql.STREAM_COUNT_SKETCH,
    streams.stream_until_threshold: streams_sql.STREAM_UNTIL_THRESHOLD,
    streams.short_batch_capture: streams_sql.SHORT_BATCH_CAPTURE,
    streams.sketch_accuracy_report: streams_sql.SKETCH_ACCURACY_REPORT,
    streams.distinct_stream_summary: streams_sql.DISTINCT_STREAM_SUMMARY,
    point_steps.parse_points: point_steps_sql.PARSE_POINTS,
    point_steps.project_features: point_steps_sql.PROJECT_FEATURES,
    point_steps.filter_group: point_steps_sql.FILTER_GROUP,
    point_steps.group_counts: point_steps_sql.GROUP_COUNTS,
    point_steps.standard_objective: point_steps_sql.STANDARD_OBJECTIVE,
    point_steps.fair_objective: point_steps_sql.FAIR_OBJECTIVE,
    point_steps.carry_empty_centers: point_steps_sql.CARRY_EMPTY_CENTERS,
    point_steps.euclidean_distance: point_steps_sql.EUCLIDEAN_DISTANCE,
    point_steps.squared_distance: point_steps_sql.SQUARED_DISTANCE,
    point_steps.interpolate_vectors: point_steps_sql.INTERPOLATE_VECTORS,
    item_steps.parse_items: item_steps_sql.PARSE_ITEMS,
    item_steps.distinct_count: item_steps_sql.DISTINCT_COUNT,
    item_steps.largest_item: item_steps_sql.LARGEST_ITEM,
    item_steps.sort_by_frequency: item_steps_sql.SORT_BY_FREQUENCY,
    item_steps.batch_distinct_items: item_steps_sql.BATCH_DISTINCT_ITEMS,
    item_steps.union_distinct_items: item_steps_sql.UNION_DISTINCT_ITEMS,
    item_steps.bucket_hash: item_steps_sql.BUCKET_HASH,
    item_steps.sign_hash: item_steps_sql.SIGN_HASH,
    item_steps.relative_error: item_steps_sql.RELATIVE_ERROR,
    item_steps.sketch_average_error: item_steps_sql.SKETCH_AVERAGE_ERROR,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_sql(spark, data_dir, plan):
    assert_matches_sql(plan(spark, data_dir), data_dir, SQL_BY_PLAN[plan])
