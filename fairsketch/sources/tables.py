"""Schemas and readers for the Parquet inputs of the built-in pipelines, and a writer for result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "point_lines": "line_id bigint, file_name string, line string",
    "geo_points": (
        "point_id bigint, features array<double>, grp string, fleet_id bigint, picked_at timestamp_ntz, load_no int"
    ),
    "profile_points": "profile_id bigint, features array<double>, grp string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "start_centers": "center_set string, cluster_idx int, center array<double>",
    "item_lines": "line_id bigint, batch_id bigint, batch_time timestamp_ntz, line string",
    "item_events": "batch_id bigint, feed string, item bigint, sent_at timestamp_ntz",
    "item_history": "item bigint, freq bigint, last_seen timestamp_ntz",
    "item_probes": "probe_id bigint, item bigint, batch_id bigint",
    "hash_coeffs": "hash_set string, hash_family string, row_idx int, a bigint, b bigint, prime bigint",
}

MICRO_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` in place as a file stream, with no ordering guarantee.

    Micro-batch size scales with the core count, so a large backlog is committed incrementally.
    """
    # A file stream requires a directory or a glob. The braces form a glob that also matches a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``<output_dir>/<name>`` with ``df`` and return the written table.

    As with every sink in this library, other contents of ``output_dir`` are left untouched.
    """
    path = f"{output_dir}/{name}"
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    df.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df
