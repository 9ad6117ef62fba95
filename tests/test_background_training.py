"""Steps that do not depend on a model run concurrently with background training."""

import pkgutil
import threading

import pytest

from logmoat.ml.bundle import CLASSIFIERS, Bundle, save_bundle
from logmoat.ml.classifiers import Classifier
from logmoat.plans import models
from logmoat.plans.catalog import named_queries
from logmoat.session import in_background
from tests import builders

TIMEOUT_SECONDS = 180
INJECTION = "/shop?id=1+union+select+2"


@pytest.fixture
def training_outlasts(monkeypatch):
    """Replace training with a stub that blocks until the named function is called."""

    def patch_training(step, trainer="archive_scoring_bundle", result=None):
        original = pkgutil.resolve_name(step)
        called = threading.Event()

        def spy(*args, **kwargs):
            called.set()
            return original(*args, **kwargs)

        def fake_train(*_):
            assert called.wait(TIMEOUT_SECONDS), f"{step} waited for the training"
            return result

        monkeypatch.setattr(step, spy)
        monkeypatch.setattr(models, trainer, fake_train)

    return patch_training


def test_background_exception_propagates_when_result_is_not_awaited(spark):
    with pytest.raises(ZeroDivisionError), in_background(spark, lambda: 1 / 0):
        pass


def test_uploads_are_parsed_and_labelled_during_training(
    spark, tables, training_outlasts
):
    training_outlasts("logmoat.jobs.uploads.label_requests")
    lines = builders.log_lines(
        site=[builders.make_access_line(), builders.make_access_line(INJECTION)]
    )
    (analysis,) = named_queries()["upload_analysis"](
        spark, tables(log_lines=lines)
    ).collect()
    assert (analysis.parsed_rows, analysis.total_attacks, analysis.peak_score) == (
        2,
        1,
        51.0,
    )


def test_capture_features_are_extracted_during_training(
    spark, tables, tmp_path, training_outlasts
):
    always_positive = Classifier(("url_length",), constant=1.0)
    bundle = Bundle(
        dict.fromkeys(CLASSIFIERS, always_positive), always_positive.features, ""
    )
    save_bundle(spark, bundle, tmp_path / "bundle")
    training_outlasts(
        "logmoat.jobs.training.stage", "train_and_store", tmp_path / "bundle"
    )
    captures = [
        {"label": label, "content": "GET / HTTP/1.1"} for label in ("benign", "attack")
    ]
    metrics_df = named_queries()["cross_corpus_evaluation"](
        spark, tables(http_captures=captures)
    )
    assert [(row.tp, row.fp, row.fn, row.tn) for row in metrics_df.collect()] == [
        (1, 1, 0, 0)
    ] * 3


def test_streamed_log_lines_are_labelled_during_training(
    spark, tables, training_outlasts
):
    training_outlasts("logmoat.streaming.ingest.web_record_changes")
    lines = builders.log_lines(
        site=[builders.make_access_line(), builders.make_access_line(INJECTION)]
    )
    events = named_queries()["stream_log_ingest"](
        spark, tables(log_lines=lines)
    ).collect()
    assert sorted((row.line_id, row.label) for row in events) == [
        (1, "benign"),
        (2, "sqli"),
    ]


def test_posted_web_records_are_validated_during_training(
    spark, tables, training_outlasts
):
    training_outlasts("logmoat.jobs.ingest.web_record_changes")
    batches = [builders.make_posted_batch({"raw_url": INJECTION}, route="weblog")]
    events = named_queries()["weblog_batch_ingest"](
        spark, tables(ingest_batches=batches)
    ).collect()
    assert [row.target for row in events] == [INJECTION]


def test_streamed_telemetry_is_loaded_during_training(
    spark, awkward_dir, training_outlasts
):
    training_outlasts("logmoat.jobs.ingest.ingest_weblog_batches")
    alerts = named_queries()["stream_batch_ingest"](spark, awkward_dir).collect()
    agent_alerts = named_queries()["agent_batch_alerts"](spark, awkward_dir).collect()
    assert agent_alerts
    assert {row[:2] for row in agent_alerts} <= {row[:2] for row in alerts}
