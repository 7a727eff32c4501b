"""Continuous patient extract refresh with Structured Streaming.

Every feed is read as a stream of appended files. Each micro-batch keeps
only the distinct person ids of its rows, rebuilds those patients from the
full current sources (restricted to the batch's key set by a semi join)
and replaces them whole in the written extract, which is published as a
new version whose log row carries the batch id. A batch id already in the
log is skipped, so a batch replayed after a restart changes nothing.
Progress is checkpointed under the run's folder; a restarted query
resumes from its checkpoint. There is no event-time cut-off: a row
arriving late or back-dated is applied like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.plans.refresh import patients_table, refresh_patients
from sparkcare.sources.loader import Sources
from sparkcare.sources.schemas import CHANGE_TIMES, SCHEMAS
from sparkcare.session import checkpointed


def feed_stream(src: Sources, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """Person ids of a feed's rows as they arrive.

    The feed is the ``<name>.parquet`` file or folder of files under
    ``location``; new files appended there are picked up by later batches.
    """
    key, _ = CHANGE_TIMES[name]
    path = os.path.join(location, f"{name}.parquet")
    reader = src.spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
    return stream.select(F.col(key).cast("long").alias("person_id"))


def changes_stream(src: Sources, location: str, feeds=None, max_files: int | None = None) -> DataFrame:
    """Union of the person ids of all feeds' arriving rows."""
    out = None
    for name in feeds or CHANGE_TIMES:
        s = feed_stream(src, location, name, max_files)
        out = s if out is None else out.unionByName(s)
    return out


def start(src: Sources, location: str, root: str, cfg: ReportConfig = ReportConfig(),
          available_now: bool = True, feeds=None, max_files: int | None = None):
    """Start the refresh query; returns the StreamingQuery.

    ``root`` holds the target table (``<root>/table``) and the stream
    checkpoint (``<root>/checkpoint``); on a cluster it lies in the shared
    folder named by ``spark.checkpoint.dir``.
    """
    table = patients_table(src.spark, os.path.join(root, "table"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        keys = batch.filter(F.col("person_id").isNotNull()).select("person_id").distinct()
        keys = checkpointed(keys)
        # Opened afresh, since files that came after the last batch are not in an earlier listing.
        refresh_patients(Sources(src.spark, location), table, cfg, mode="build", cohort=keys, batch_id=batch_id, track_sources=False)

    writer = changes_stream(src, location, feeds, max_files).writeStream \
        .option("checkpointLocation", os.path.join(root, "checkpoint")) \
        .foreachBatch(apply_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_completion(src: Sources, location: str, root: str, cfg: ReportConfig = ReportConfig(),
                      feeds=None, max_files: int | None = None) -> DataFrame:
    """Consume everything available, stop, and return the target table."""
    query = start(src, location, root, cfg, available_now=True, feeds=feeds, max_files=max_files)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return patients_table(src.spark, os.path.join(root, "table")).read()
