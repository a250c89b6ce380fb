"""Jobs that prepare model inputs, train and compare the regressors, and score requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.models import chases, elevens
from crease.models import preprocessing as prep
from crease.models import training
from crease.operators import features as feature_ops
from crease.operators.innings import innings_progress
from crease.operators.scorecards import innings_summary
from crease.plans import inputs
from crease.plans.jobs import build_training_set, features_point_in_time, training_set
from crease.session import scratch_path, table_path
from crease.sources.sinks import read_table, write_table


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows of the training table: gaps filled, ids and season dropped."""
    return prep.model_inputs(build_training_set(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with a reproducible ``is_test`` flag (about 20%)."""
    return prep.split_train_test(build_training_set(spark, data_dir))


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs with the four numbers standardized over all rows."""
    rows = model_inputs(spark, data_dir)
    return prep.standardize_numeric(rows, rows).select(*prep.CATEGORICAL, *prep.NUMERIC, prep.LABEL)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of each categorical feature and their one-hot positions, fitted on all rows."""
    return prep.category_positions(model_inputs(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row as one feature vector, with the encoding fitted on train rows."""
    split = prep.split_train_test(training_set(spark, data_dir))
    encoder = prep.fit_encoder(split.where(~F.col("is_test")))
    return encoder.transform(split).select(*prep.SPLIT_KEYS, "is_test", prep.LABEL, "features")


def _fit_and_predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    split = prep.split_train_test(training_set(spark, data_dir))
    encoder, encoded = training.encode_and_store(split.where(~F.col("is_test")),
                                                 scratch_path(spark, "encoded"))
    model = training.fit_model(name, encoder, encoded)
    return training.predictions(model, split)


def fit_linear_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions of fantasy points for every training row."""
    return _fit_and_predict(spark, data_dir, training.LINEAR)


def fit_forest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest predictions of fantasy points for every training row."""
    return _fit_and_predict(spark, data_dir, training.FOREST)


def fit_boosted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of fantasy points for every training row."""
    return _fit_and_predict(spark, data_dir, training.BOOSTED)


def models_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained on this version of the feeds are kept by name."""
    return f"{inputs.shared_root(spark, data_dir)}/models"


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models on one split, keep them by name, write and return the metrics."""
    stored = training_set(spark, data_dir)
    split = prep.split_train_test(stored)
    metrics, models = training.compare_models(split, scratch_path(spark, "encoded"))
    training.save_models(spark, models, models_dir(spark, data_dir))
    out = table_path(spark, "model_metrics")
    write_table(metrics, out)
    return read_table(spark, out)


def predict_points(spark: SparkSession, data_dir: str, model_name: str = training.FOREST) -> DataFrame:
    """Score every prediction request with a named model trained by ``compare_models``."""
    if model_name not in training.MODEL_NAMES:
        raise ValueError(training.unknown_model(model_name))
    root = models_dir(spark, data_dir)
    try:
        model = training.load_model(spark, root, model_name)
    except FileNotFoundError:
        compare_models(spark, data_dir)
        model = training.load_model(spark, root, model_name)
    return training.score_requests(model, inputs.requests(spark, data_dir))


def request_prediction_error(spark: SparkSession, data_dir: str, model_name: str = training.FOREST) -> DataFrame:
    """How far each request's prediction was from the points its player then scored.

    Also writes the model's RMSE and R-squared over the requests with actual points as the
    table ``request_metrics``.
    """
    errors = training.prediction_errors(
        predict_points(spark, data_dir, model_name), inputs.requests(spark, data_dir),
        inputs.request_matches(spark, data_dir), inputs.features(spark, data_dir))
    stored = spark.read.parquet(write_table(errors, table_path(spark, "request_errors")))
    write_table(training.regression_metrics(stored.where("actual_points IS NOT NULL"), "actual_points", "predicted_points"),
                table_path(spark, "request_metrics"))
    return stored


def chase_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chasing side's chance of winning after each over of every decided chase."""
    balls = inputs.clean_balls(spark, data_dir)
    path = scratch_path(spark, "chase-states")
    chases.chase_states(inputs.clean_matches(spark, data_dir), innings_summary(balls), innings_progress(balls)
                        ).write.parquet(path)
    return chases.chase_win_chances(spark.read.parquet(path))


def pick_elevens(spark: SparkSession, data_dir: str, cut_off: str | None = None) -> DataFrame:
    """For every match from ``cut_off`` on, the eleven players with the most predicted points.

    The forest learns from earlier matches alone, on features that look back only. By default the
    cut-off is 1 January of the year of the newest match. Writes the picks, and the
    model's RMSE and R-squared on the later matches as the table ``eleven_metrics``.
    """
    dates = inputs.clean_matches(spark, data_dir).select(F.col("id").alias("match_id"), "date")
    since = (F.trunc(F.lit(dates.agg(F.max("date")).first()[0]), "year") if cut_off is None
             else F.lit(cut_off).cast("date"))
    path = scratch_path(spark, "dated-training-rows")
    (feature_ops.training_set(features_point_in_time(spark, data_dir)).join(dates, "match_id")
     .withColumn("is_test", F.col("date") >= since).write.parquet(path))
    rows = spark.read.parquet(path)
    encoder, encoded = training.encode_and_store(rows.where("NOT is_test"), scratch_path(spark, "encoded"))
    model = training.fit_model(training.FOREST, encoder, encoded)
    predicted = spark.read.parquet(write_table(training.predictions(model, rows.where("is_test")),
                                               table_path(spark, "later_predictions")))
    write_table(training.regression_metrics(predicted), table_path(spark, "eleven_metrics"))
    return spark.read.parquet(write_table(elevens.pick_elevens(predicted), table_path(spark, "elevens")))
