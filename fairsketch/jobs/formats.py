"""Line templates for the text reports. Downstream programs parse these, so the wording must not change."""

# Shared by both clustering reports.
POINT_ARGUMENTS = "Input file = {path}, L = {partitions}, K = {k}, M = {iterations}"
POINT_TOTALS = "N = {n}, NA = {n_a}, NB = {n_b}"

# Clustering audit report.
STANDARD_OBJECTIVE = "Delta(U,C) = {delta:.6f}"
FAIR_OBJECTIVE = "Phi(A,B,C) = {phi:.6f}"
COORDINATE = "{:.6f}"
CLUSTER_LINE = "i = {i}, center = ({center}), NA{i} = {n_a}, NB{i} = {n_b}"

# Standard vs. fair k-means comparison report.
MODEL_OBJECTIVE = "Fair Objective with {model} Centers = {phi:.4f}"
TRAINING_TIME = "Time to compute {model} centers = {ms} ms"
SCORING_TIME = "Time to compute objective with {model} centers = {ms} ms"

# Sketch report. HEAVY_HITTER_LINE uses printf-style placeholders because Spark's format_string renders it.
PORT = "Port = {}"
SOURCE = "Source = {}"
SKETCH_ARGUMENTS = "{source} T = {threshold} D = {depth} W = {width} K = {k}"
SKETCH_SUMMARY = (
    "Number of processed items = {n_processed}",
    "Number of distinct items  = {n_distinct}",
    "Number of Top-K Heavy Hitters = {n_hitters}",
    "Avg Relative Error for Top-K Heavy Hitters with CM = {avg_cm_error}",
    "Avg Relative Error for Top-K Heavy Hitters with CS = {avg_cs_error}",
)
HEAVY_HITTER_HEADING = "Top-K Heavy Hitters:"
HEAVY_HITTER_LINE = "Item %d True Frequency = %d Estimated Frequency with CM = %d"

# Distinct count report.
DISTINCT_SUMMARY = (
    "Threshold = {threshold}",
    "Number of items processed = {n_processed}",
    "Number of distinct items = {n_distinct}",
    "Largest item = {largest_item}",
)

# Appended after the metrics in both streaming reports if the run timed out.
TIMED_OUT = "Stopped at the timeout, before the threshold was reached"
