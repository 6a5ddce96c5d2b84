"""Tests that the quality classifier learns only from training labels and scores the full text."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tripledger.llm import convnet, queries
from tripledger.llm.convnet import ByteConvNet
from tripledger.llm.quality import drop_low_quality, fit_quality_model, quality_score


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted text for testing."""
    return generate_text(seed, n_words).replace(" ", "$$$ ")


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int"), "text", "label"
    )


@pytest.fixture(scope="module")
def model(spark) -> ByteConvNet:
    docs = [
        (n, generate_text(n, 60) if n % 2 else generate_low_quality_text(n, 60))
        for n in range(60)
    ]
    label_rows = [
        *[(n, n % 2) for n in range(60)],
        (1, 1),
        (None, 0),
        (9001, 0),
        (9002, None),
        (77, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*docs, *EDGE_CASE_DOCS]), "quality", "label", "size"
    )
    return fit_quality_model(docs_df, labels(spark, label_rows), steps=60)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_net = convnet.fit(pa.array(["a", "b"]), np.array([0, 1]), steps=0, seed=0)
    net = ByteConvNet(*(rng.normal(0, 0.2, weights.shape) for weights in initial_net))
    texts = rng.integers(97, 123, (3, convnet.CHUNK_BYTES), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(texts.T.astype(int), 5, axis=0)
    targets = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed_net = net._replace(**{name: getattr(net, name) + delta})
        scores = perturbed_net.score(pa.array([text.tobytes() for text in texts]))
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in net.gradient(windows, targets)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name


@pytest.mark.parametrize("length", [1, 127, 128, 129, 248, 249, 400])
def test_every_byte_affects_score(model, length):
    baseline = "a" * length
    variants = [f"{baseline[:i]}${baseline[i + 1 :]}" for i in range(length)]
    baseline_score, *scores = model.score(pa.array([baseline, *variants]))
    assert baseline_score not in scores


def test_high_quality_prefix_does_not_mask_low_quality_text(model):
    clean_score, corrupted_score = model.score(
        pa.array(
            [
                generate_text(99, 20_000),
                f"{generate_text(99, 2000)} {generate_low_quality_text(99, 18_000)}",
            ]
        )
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


def test_scores_edge_cases_and_drops_low_quality_rows(spark, model):
    scored = (
        documents(spark, EDGE_CASE_DOCS)
        .select("doc_id", quality_score("text", model))
        .collect()
    )
    assert len(scored) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[9001] == pytest.approx(dict(scored)[9002])

    docs = [
        (1, generate_text(70, 50)),
        (1, generate_text(70, 50)),
        (None, generate_text(71, 50)),
        (1, generate_low_quality_text(72, 50)),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, docs), "score"), model, 0.3
    )
    assert collect_sorted(filtered_df) == [(*doc, "clash", "clash") for doc in docs[:3]]
    assert drop_low_quality(documents(spark, []), model, 0.3).collect() == []


@pytest.mark.parametrize(
    ("count", "bounds", "share"),
    [
        (0, {}, 0.5),
        (8, {}, 0.9),
        (8, {"sample_rows": 3}, 0.8),
        (8, {"sample_bytes": 9}, 0.75),
    ],
)
def test_single_class_model_predicts_smoothed_prior_of_bounded_sample(
    spark, count, bounds, share
):
    docs_df = documents(spark, [(n, "text") for n in range(count)])
    model = fit_quality_model(
        docs_df, labels(spark, [(n, 1) for n in range(count)]), **bounds
    )
    assert model.score(pa.array(["any", None])) == pytest.approx([share, share])


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(50) if zlib.crc32(str(n).encode()) % 5 == 0]
    docs_df = documents(spark, [(n, "text") for n in range(50)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = labels(spark, [(n, int(n not in held_out_ids)) for n in range(50)])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    scored = queries.quality_scores(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in scored if row.held_out) == held_out_ids
    assert scored[0].score == pytest.approx(1 - 1 / (52 - len(held_out_ids)))


def test_sample_scoring_meets_held_out_recall_in_single_pass(spark, sample_dir):
    ground_truth = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(ground_truth["doc_id"], ground_truth["quality"]))
    scored_df = queries.quality_scores(spark, sample_dir)
    held_out_rows = [
        row for row in scored_df.collect() if row.held_out and row.doc_id in label_by_id
    ]

    for label, min_recall in ((1, 0.98), (0, 0.8)):
        correct = [
            row.predicted == label
            for row in held_out_rows
            if label_by_id[row.doc_id] == label
        ]
        assert np.mean(correct) >= min_recall
    plan = get_executed_plan(scored_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
