"""Tests for train/test splits, resampling and nearest neighbour search."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from logmoat.ml import neighbours, sampling
from logmoat.ml.matrix import CONTINUOUS_FEATURES, class_sizes, continuous_features
from logmoat.ml.smote import smote, generate_synthetic_rows
from logmoat.plans import models
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql


def matrix(spark, benign_count, attack_count):
    return spark.range(benign_count + attack_count).selectExpr(
        "id AS request_id",
        "double(id % 7) AS size",
        "double(id % 2) AS flag",
        f"int(id >= {benign_count}) AS y",
    )


@pytest.mark.parametrize(
    "sizes, held_out",
    [((90, 10), {0: 23, 1: 3}), ((5, 0), {0: 1}), ((300_001, 2), {0: 75_000, 1: 1})],
)
def test_stratified_split_holds_out_exact_count_per_class(spark, sizes, held_out):
    split_df = sampling.with_split(matrix(spark, *sizes))
    assert class_sizes(sampling.get_held_out_rows(split_df)) == held_out


def test_single_row_class_disables_stratification(spark):
    assert (
        sampling.get_held_out_rows(sampling.with_split(matrix(spark, 8, 1))).count()
        == 3
    )


@pytest.mark.parametrize(
    "draw", [sampling.with_split, sampling.with_kept, sampling.oversample]
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    df = matrix(spark, 300, 40)
    baseline = collect_rows(draw(df).orderBy("request_id"))
    assert_same_rows(draw(df.repartition(5, "size")), baseline)
    assert collect_rows(draw(df, seed=1).orderBy("request_id")) != baseline


def test_sample_has_exact_size_and_is_uniform_over_ids(spark):
    sample = sampling.uniform_sample(matrix(spark, 10_000, 0), 2_000).collect()
    decile_counts = Counter(row.request_id // 1_000 for row in sample)
    assert len(sample) == 2_000 and all(
        150 < decile_counts[decile] < 250 for decile in range(10)
    )


def test_resampled_sets_are_balanced_and_contain_only_original_rows(spark):
    df = matrix(spark, 90, 10)
    undersampled_df = sampling.undersample(df)
    oversampled_df = sampling.oversample(df)
    assert class_sizes(undersampled_df.distinct()) == {0: 10, 1: 10}
    assert class_sizes(oversampled_df) == {0: 90, 1: 90}
    assert (
        set(undersampled_df.collect())
        < set(oversampled_df.collect())
        == set(df.collect())
    )


def test_resampling_queries_return_one_row_per_request(spark, awkward_dir):
    targets = {
        row["request_id"]: row["y"]
        for row in run_reference_sql("class_weights", awkward_dir)
    }
    minority_count, majority_count = sorted(Counter(targets.values()).values())
    undersampled = pd.DataFrame(
        collect_rows(models.random_undersampling(spark, awkward_dir))
    )
    oversampled = pd.DataFrame(
        collect_rows(models.random_oversampling(spark, awkward_dir))
    )
    for result in (undersampled, oversampled):
        assert sorted(zip(result.request_id, result.y)) == sorted(targets.items())
    assert list(undersampled.groupby("y").kept.sum()) == [
        minority_count,
        minority_count,
    ]
    assert list(oversampled.groupby("y").copies.sum()) == [
        majority_count,
        majority_count,
    ]


def test_neighbours_are_exact_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_VISITS_PER_COPY", 60)
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.integers(0, 4, (200, 3)), rng.normal(size=(200, 3)), [[99, 0, 0]]]
    )
    df = spark.createDataFrame(pd.DataFrame(points, columns=list("abc")).reset_index())
    actual = dict(
        neighbours.find_nearest_neighbours(
            df, "index", "abc", 4, block_size=25
        ).collect()
    )
    distances = np.square(points[:, None] - points).sum(axis=2)
    assert actual == dict(
        enumerate(np.argsort(distances, kind="stable")[:, :4].tolist())
    )


def test_smote_interpolates_towards_a_nearest_neighbour(spark, data_dir):
    pdf = pd.DataFrame(run_reference_sql("feature_matrix_export", data_dir)).set_index(
        "request_id"
    )
    class_counts = pdf.y.value_counts()
    minority = pdf.loc[pdf.y == class_counts.idxmin(), list(CONTINUOUS_FEATURES)]
    synthetic = pd.DataFrame(collect_rows(models.smote_oversampling(spark, data_dir)))
    assert sorted(synthetic.sample_no) == list(
        range(1, class_counts.max() - class_counts.min() + 1)
    )
    assert (
        synthetic.mix.between(0, 1).all()
        and (synthetic.base_id != synthetic.neighbor_id).all()
    )

    base = minority.loc[synthetic.base_id].to_numpy()
    neighbour = minority.loc[synthetic.neighbor_id].to_numpy()
    interpolated = base + synthetic.mix.to_numpy()[:, None] * (neighbour - base)
    assert synthetic[list(CONTINUOUS_FEATURES)].to_numpy() == pytest.approx(
        interpolated
    )
    third_nearest = [
        np.sort(np.square(minority.to_numpy() - row).sum(axis=1))[3] for row in base
    ]
    assert (
        np.square(neighbour - base).sum(axis=1) <= np.array(third_nearest) + 1e-9
    ).all()


def test_smote_balances_classes_without_interpolating_flags(spark):
    balanced_df = smote(matrix(spark, 60, 6), ["size"])
    assert class_sizes(balanced_df) == {0: 60, 1: 60}
    assert {row.flag for row in balanced_df.collect()} == {0.0, 1.0}


def test_continuous_features_exclude_id_label_and_categorical_columns(spark):
    numeric_columns = (
        "request_id",
        "status",
        "is_404",
        "url_length",
        "win_gap_std",
        "y",
    )
    df = spark.range(1).selectExpr(
        "'GET' AS method", *[f"id AS {name}" for name in numeric_columns]
    )
    assert continuous_features(df) == ["url_length", "win_gap_std"]


def test_smote_handles_single_minority_row_or_single_class(spark):
    synthetic = generate_synthetic_rows(matrix(spark, 4, 1), ["size"]).collect()
    assert [(row.base_id, row.neighbor_id, row.size) for row in synthetic] == [
        (4, 4, 4.0)
    ] * 3
    assert generate_synthetic_rows(matrix(spark, 4, 0), ["size"]).count() == 0
