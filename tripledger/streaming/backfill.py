"""Backfill a streaming job by replaying a stored table through it.

Historical data is delivered in batches, like live data, and the job resumes from its checkpoint for
each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripledger import filesystem
from tripledger.runtime import run_concurrently
from tripledger.streaming.portions import start_stream


def backfill(
    job: Callable[..., DataStreamWriter],
    inputs: Sequence[Sequence[DataFrame]],
    folder: str,
) -> None:
    """Deliver each input's batches under ``folder``, running ``job`` after each delivery.

    All batches are staged before the first is delivered, so repeating the call after an
    interruption delivers only the pending ones.

    Args:
        job: builds a stream writer from one streaming DataFrame per input.
        inputs: each input's batches in arrival order; all inputs must have the same number.
        folder: the base directory for deliveries. The job reads ``arrived/*/<input number>`` in it.
    """
    spark = inputs[0][0].sparkSession
    pending_dir = f"{folder}/waiting"
    source_dir = f"{folder}/arrived"
    if not filesystem.exists(spark, pending_dir):
        staging_dir = f"{folder}/draft-{uuid.uuid4().hex}"
        writes = [
            partial(df.write.parquet, f"{staging_dir}/{batch_no}/{input_no}")
            for batch_no, batch_dfs in enumerate(zip(*inputs, strict=True))
            for input_no, df in enumerate(batch_dfs)
        ]
        run_concurrently(spark, *writes)
        filesystem.rename(spark, staging_dir, pending_dir)

    streams = [
        spark.readStream.schema(batches[0].schema).parquet(f"{source_dir}/*/{input_no}")
        for input_no, batches in enumerate(inputs)
    ]
    writer = job(*streams).trigger(availableNow=True)
    for batch_no in range(len(inputs[0])):
        if filesystem.exists(spark, f"{pending_dir}/{batch_no}"):
            filesystem.rename(
                spark, f"{pending_dir}/{batch_no}", f"{source_dir}/{batch_no}"
            )
        start_stream(spark, writer).awaitTermination()
