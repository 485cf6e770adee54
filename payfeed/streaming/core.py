"""Structured Streaming building blocks: stream readers for the payroll
extracts, an idempotent changelog sink for update-mode aggregates, and a
runner that drains the available input and stops.

Exactly-once. File sinks commit through their own metadata log. Update-mode
aggregates are written by `foreachBatch` into `<table>/delta/batch_id=<n>/`
with overwrite, so a micro-batch replayed after a failure rewrites the same
folder instead of adding rows; the checkpoint (offsets plus state) lets a
restarted query resume at the first uncommitted batch. The current table is
the latest version of each key, read back with one distributed
`groupBy(...).agg(max_by(...))` over the newest snapshot and the deltas after
it; snapshots are written every few batches so reads stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payfeed.sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet files of one extract with its declared schema.

    Reads `<source_dir>/<name>/` or `<source_dir>/<name>.parquet/` when it is a folder (new files arriving there
    become new micro-batches), else the file `<source_dir>/<name>.parquet`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (f"{source_dir}/{name}", f"{source_dir}/{name}.parquet"):
        if _is_folder(spark, folder):
            return reader.option("recursiveFileLookup", "true").parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


SNAPSHOT_EVERY = 20


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(place) and fs.getFileStatus(place).isDirectory()


def _hadoop_dirs(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numeric suffixes of the completely written sub-folders of `path` named `<prefix><n>`."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(base)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def changelog_writer(table_path: str, keys: list[str] | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    """foreachBatch function writing each micro-batch's updated rows to
    `<table>/delta/batch_id=<n>` (overwrite: a replayed batch replaces, never
    duplicates). With `keys`, every `snapshot_every` batches it also writes the
    current table to `<table>/snapshot/batch_id=<n>`, so reads never merge more
    than `snapshot_every` deltas however long the stream runs."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/delta/batch_id={batch_id}")
        if keys is not None and batch_id > 0 and batch_id % snapshot_every == 0:
            current = read_changelog(batch.sparkSession, table_path, keys, before=batch_id)
            current.write.mode("overwrite").parquet(f"{table_path}/snapshot/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, table_path: str, keys: list[str], schema=None, before: int | None = None) -> DataFrame:
    """The current table: for every key, its row from the latest batch, read
    from the newest snapshot (older than batch `before`, if given) plus the
    deltas written after it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    snapshots = _hadoop_dirs(spark, f"{table_path}/snapshot", "batch_id=")
    if before is not None:
        snapshots = [n for n in snapshots if n < before]
    log = reader.parquet(f"{table_path}/delta")
    if snapshots:
        last = snapshots[-1]
        base = spark.read.parquet(f"{table_path}/snapshot/batch_id={last}").withColumn("batch_id", F.lit(last))
        log = log.where(F.col("batch_id") > last).unionByName(base.select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("row")
    return log.groupBy(*keys).agg(latest).select(*keys, "row.*")


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with trigger(availableNow=True) to finish, and
    surface its failure if it had one."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def start(df: DataFrame, checkpoint: str, *, foreach_batch=None, path: str | None = None,
          output_mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a streaming query with a checkpoint, into a file sink or foreachBatch."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").start(path)
