"""Document quality scoring with a byte-level convolutional network.

The model is trained on a bounded sample of labelled documents. Inference is a single pass over the
untruncated texts with no shuffle, and uses the text as its only feature.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm import convnet
from tripledger.llm.convnet import ByteConvNet
from tripledger.llm.texts import make_text_udf

# Bytes of text per scoring batch.
_SCORE_BYTES = 4 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    sample_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ByteConvNet:
    """Train a quality classifier on a sample of ``docs`` joined to ``labels`` on ``doc_id``.

    Labels other than 0 and 1, null ids and null texts are ignored. Duplicate ids are resolved by
    taking the minimum label and the minimum text. Unless both classes are present, the model scores
    every text with the smoothed positive rate, which is 0.5 if there are no examples.

    Args:
        docs: Rows of ``doc_id`` and ``text``. Other columns are ignored.
        labels: Rows of ``doc_id`` and ``quality``. Other columns are ignored.
        sample_rows: Maximum number of labelled documents to train on, sampled by id hash.
        sample_bytes: Maximum total bytes of training text. The longest texts are dropped first.
        steps: Number of gradient steps.
        seed: Random seed for sampling, weight initialisation and training order.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(min(quality)) AS label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(sample_rows)
    )
    # The broadcast and the unpartitioned window both hold at most sample_rows rows.
    sample = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.expr("min(text) AS text"))
        .withColumn("size", F.octet_length("text"))
        .withColumn("size_so_far", F.expr("sum(size) OVER (ORDER BY size, doc_id)"))
        .filter(F.col("size_so_far") <= sample_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    return convnet.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def quality_score(text: Column | str, model: ByteConvNet) -> Column:
    """Return the probability that a text of any length is high quality, treating null as empty."""
    return make_text_udf(
        lambda texts: pa.array(model.score(texts)), "double", _SCORE_BYTES
    )(text)


def drop_low_quality(
    docs: DataFrame, model: ByteConvNet, min_score: float
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``text`` scores at least ``min_score``.

    Rows are scored independently, so duplicates are all kept or all dropped. Empty input produces
    empty output. All other columns pass through unchanged, regardless of their names and values.
    """
    return docs.filter(quality_score("text", model) >= min_score)
