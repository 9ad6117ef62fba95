"""Commands that train and evaluate models."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logmoat.cli.options import FEATURES_HELP
from logmoat.jobs import training
from logmoat.jobs.access_logs import read_feature_table
from logmoat.ml.matrix import build_feature_matrix
from logmoat.ml.sampling import SEED
from logmoat.operators.labelling import BENIGN
from logmoat.sources.http_captures import parse_captures, read_capture_files


def register(add_command: Callable[..., ArgumentParser]) -> None:
    """Register the model training and evaluation subcommands."""
    command = _add_features_argument(add_command("matrix", export_matrix))
    command.add_argument(
        "--output", required=True, help="new folder for table and catalogue"
    )
    command.add_argument(
        "--resample", choices=training.RESAMPLERS, help="balance the classes"
    )

    command = _add_features_argument(add_command("train", train))
    command.add_argument("--bundle", required=True, help="where to store the models")
    command.add_argument(
        "--metrics", required=True, help="new folder for the metrics as CSV"
    )
    command.add_argument(
        "--quick", action="store_true", help="fit on a sample of 50,000 rows"
    )

    command = _add_features_argument(add_command("balance", balance))
    command.add_argument(
        "--output", required=True, help="new folder for the best training set"
    )

    command = _add_capture_arguments(
        _add_features_argument(add_command("fine-tune", fine_tune))
    )
    command.add_argument(
        "--bundle", required=True, help="bundle to back up and replace"
    )

    command = _add_capture_arguments(add_command("evaluate", evaluate))
    command.add_argument("--bundle", required=True, help="bundle to evaluate")
    command.add_argument(
        "--examples", required=True, help="new folder for sample hits and misses"
    )


def _add_features_argument(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("features", help=FEATURES_HELP)
    command.add_argument("--seed", type=int, default=SEED)
    return command


def _add_capture_arguments(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--benign", nargs="+", required=True, help="files of harmless raw HTTP"
    )
    command.add_argument(
        "--attacks", nargs="+", required=True, help="files of hostile raw HTTP"
    )
    return command


def _load_feature_matrix(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return build_feature_matrix(read_feature_table(spark, arguments.features))


def _load_captures(spark: SparkSession, arguments: Namespace) -> DataFrame:
    benign = read_capture_files(spark, arguments.benign, BENIGN)
    malicious = read_capture_files(spark, arguments.attacks, "attack")
    return parse_captures(benign.unionByName(malicious))


def export_matrix(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Export the training table and feature catalogue, optionally resampling to balance classes."""
    matrix = _load_feature_matrix(spark, arguments)
    if arguments.resample:
        matrix = training.RESAMPLERS[arguments.resample](matrix, seed=arguments.seed)
    return training.export_matrix(matrix, arguments.output).groupBy("y").count()


def train(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Train the classifiers and the anomaly detector on a feature table."""
    matrix = _load_feature_matrix(spark, arguments)
    return training.train_suite(
        matrix, arguments.bundle, arguments.metrics, arguments.quick, arguments.seed
    )


def balance(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Compare class balancing strategies and save the best training set."""
    return training.compare_balancing(
        _load_feature_matrix(spark, arguments), arguments.output, arguments.seed
    )


def fine_tune(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Retrain a bundle on labelled HTTP captures combined with a feature table."""
    captures = _load_captures(spark, arguments)
    matrix = _load_feature_matrix(spark, arguments)
    return training.fine_tune(captures, matrix, arguments.bundle, arguments.seed)


def evaluate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Evaluate a bundle's classifiers on labelled HTTP captures."""
    captures = _load_captures(spark, arguments)
    return training.evaluate_on_captures(captures, arguments.bundle, arguments.examples)
