"""Queries for labels, tabular features, feature scaling and the full feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.functions import tabular
from ripplecast.functions.labels import engagement_class, label
from ripplecast.functions.tabular import NUMERIC_FEATURES
from ripplecast.functions.vectors import vector_to_columns
from ripplecast.operators.categories import Categories
from ripplecast.operators.feature_model import FeatureModel, numeric_features
from ripplecast.operators.scaling import RobustScaler
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.operators.text_models import EncodedText, SifText, TfIdfText
from ripplecast.queries.tables import Tables
from ripplecast.schema import TARGETS
from ripplecast.session import run_concurrently
from ripplecast.sources.versions import VersionedFolder


def fit_features(
    tables: Tables, text_model: type[TfIdfText | SifText] = TfIdfText
) -> FeatureModel:
    """Fit the feature model on the full training log."""
    return FeatureModel.fit(
        tables.read("train_log"),
        tables.language_ranks,
        lambda: text_model.fit(tables.spread("train_log"), tables.word_vectors),
    )


def _build_feature_matrix(model: FeatureModel, log_df: DataFrame) -> DataFrame:
    return model.transform(log_df).select(
        "row_id", *vector_to_columns("features", model.names)
    )


def engagement_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four labels and the 16-way engagement class for each training row."""
    labels = [label(target.name).alias(f"label_{target.name}") for target in TARGETS]
    log_df = Tables(spark, folder).read("train_log")
    return log_df.select(
        "row_id",
        "tweet_id",
        "reader_id",
        *labels,
        engagement_class().alias("engagement_class"),
    )


def content_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the media counts, link flag, language rank and UTC hour for each training row."""
    tables = Tables(spark, folder)
    log_df = tables.read("train_log")
    features = tabular.content_features(log_df, tables.language_ranks)
    return log_df.select(
        "row_id", *(column.alias(name) for name, column in features.items())
    )


def account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the follow counts and ratios, account ages and verification flags for each training row."""
    features = (
        column.alias(name) for name, column in tabular.account_features().items()
    )
    return Tables(spark, folder).read("train_log").select("row_id", *features)


def tweet_type_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the test log's tweet types using the category codes fitted on the training log."""
    tables = Tables(spark, folder)
    encoded_df = Categories.of(tables.read("train_log"), "tweet_type").encode(
        tables.read("test_log"), "tweet_type"
    )
    return encoded_df.selectExpr("row_id", "tweet_type", "code AS type_code", "one_hot")


def robust_scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles of the 16 numeric features."""
    tables = Tables(spark, folder)
    features_df = numeric_features(tables.read("train_log"), tables.language_ranks)
    return RobustScaler.fit(features_df, NUMERIC_FEATURES).to_frame(spark)


def approx_scaler_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of the 16 numeric features from quantile summaries, with a rank error of 0.001."""
    tables = Tables(spark, folder)
    features_df = numeric_features(tables.spread("train_log"), tables.language_ranks)
    return (
        RobustScaler.fit_approximately(features_df, NUMERIC_FEATURES)
        .to_frame(spark)
        .drop("feature_index")
    )


def scaler_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift as the change in the scaled test features when the scaler is refitted on the test log."""
    tables = Tables(spark, folder)
    train_df, test_df = (
        numeric_features(tables.read(name), tables.language_ranks)
        for name in ("train_log", "test_log")
    )
    train_scaler, test_scaler = run_concurrently(
        spark,
        lambda: RobustScaler.fit(train_df, NUMERIC_FEATURES),
        lambda: RobustScaler.fit(test_df, NUMERIC_FEATURES),
    )
    stats_df = create_small_dataframe(
        spark,
        [
            (
                name,
                train_stats.median,
                train_stats.scale,
                test_stats.median,
                test_stats.scale,
            )
            for (name, train_stats), test_stats in zip(
                train_scaler.quartiles.items(), test_scaler.quartiles.values()
            )
        ],
        "feature string, train_median double, train_scale double, test_median double, test_scale double",
    )
    return stats_df.join(test_scaler.shift_from(train_scaler, test_df), "feature")


def feature_matrix_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Build the test log's 44 features with TF-IDF text vectors, using statistics fitted on the training log."""
    tables = Tables(spark, folder)
    return _build_feature_matrix(fit_features(tables), tables.spread("test_log"))


def feature_matrix_sif(spark: SparkSession, folder: str) -> DataFrame:
    """Build the test log's 44 features with SIF text vectors, using statistics fitted on the training log."""
    tables = Tables(spark, folder)
    return _build_feature_matrix(
        fit_features(tables, SifText), tables.spread("test_log")
    )


def feature_matrix_text_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the test log's 44 features with text vectors from the stored reply encoder."""
    tables = Tables(spark, folder)
    model = FeatureModel.fit(
        tables.read("train_log"),
        tables.language_ranks,
        lambda: EncodedText(tables.word_vectors, tables.network("text_encoder_reply")),
    )
    return _build_feature_matrix(model, tables.spread("test_log"))


def positive_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the synthesizer's input: features of the rows with a reply, scaled with statistics fitted on all rows."""
    tables = Tables(spark, folder)
    return _build_feature_matrix(
        fit_features(tables), tables.read("train_log").filter("reply_ts IS NOT NULL")
    )


def save_and_reload_feature_state(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the feature model, and return one row per reloaded statistic."""
    fitted_model = fit_features(Tables(spark, folder), SifText)
    model_folder = VersionedFolder.scratch(spark, "features")
    with model_folder.new_version() as version:
        fitted_model.save(version)

    model = FeatureModel.load(model_folder.require())
    stats_rows = [
        *(
            ("median", name, quartiles.median)
            for name, quartiles in model.scaler.quartiles.items()
        ),
        *(
            ("scale", name, quartiles.scale)
            for name, quartiles in model.scaler.quartiles.items()
        ),
        *(
            ("sif_direction", str(dim), loading)
            for dim, loading in enumerate(model.text.component.direction)
        ),
    ]
    terms_df = model.text.means.terms.table.withColumnRenamed("token", "item")
    token_stats_df = terms_df.unpivot(
        "item", ["idf", "frequency"], "kind", "stored_value"
    )
    type_codes_df = model.tweet_types.codes().selectExpr(
        "'tweet_type_code'", "category", "double(code)"
    )
    stats_df = create_small_dataframe(
        spark, stats_rows, "kind string, item string, stored_value double"
    )
    return stats_df.union(type_codes_df).unionByName(token_stats_df)
