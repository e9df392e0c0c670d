"""Load engagement logs, train models on them, and predict who will reply, retweet, quote or like."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from ripplecast.functions.draws import DEFAULT_SEED
from ripplecast.learning.autoencoder import AutoencoderSettings
from ripplecast.learning.classifier import CLASSIFIER_SCHEDULE
from ripplecast.learning.deep_clusters import CLUSTER_SCHEDULE
from ripplecast.learning.glove import GloveSettings
from ripplecast.learning.synthesizer import (
    DEFAULT_SYNTHETIC_RATIO,
    SYNTHESIZER_SCHEDULE,
    GameRules,
)
from ripplecast.learning.text_encoder import TEXT_ENCODER_SCHEDULE
from ripplecast.operators.sampling import DEFAULT_TRAIN_RATIO
from ripplecast.operators.text_models import TEXT_MODELS
from ripplecast.plans.delivery import Recipe, load_delivery
from ripplecast.plans.model_folder import ModelFolder
from ripplecast.plans.prediction import Predictor
from ripplecast.plans.pretraining import (
    ClusterPretraining,
    load_or_train_vectors,
    train_text_encoder,
    train_word_vectors,
)
from ripplecast.plans.training import (
    Oversampling,
    TrainingSet,
    train_classifiers,
    train_synthesizer,
)
from ripplecast.plans.updating import update_models
from ripplecast.schema import TARGETS
from ripplecast.session import build_session
from ripplecast.sources.log_table import LogTable
from ripplecast.sources.prediction_files import VARIANTS
from ripplecast.sources.versions import VersionedFolder

OPTIONS = {
    "source": dict(required=True, help="folder of log files named part-NNNNN"),
    "files": dict(
        type=int, nargs="+", help="numbers of the log files to use (default: all)"
    ),
    "train-files": dict(
        type=int,
        nargs="+",
        required=True,
        help="numbers of the log files to learn from",
    ),
    "score-files": dict(
        type=int, nargs="+", required=True, help="numbers of the log files to score"
    ),
    "strict": dict(
        action="store_true", help="fail on bad lines instead of setting them aside"
    ),
    "log": dict(required=True, help="folder of the stored log table"),
    "models": dict(required=True, help="model folder"),
    "output": dict(required=True, help="folder for the prediction file"),
    "target": dict(required=True, choices=[target.name for target in TARGETS]),
    "text-model": dict(
        type=str.upper, choices=list(TEXT_MODELS), default=Recipe.text_model
    ),
    "variant": dict(
        choices=VARIANTS, default="gan", help="gan if trained with synthetic positives"
    ),
    "languages": dict(
        nargs="*", required=True, help="language ids to rank, most important first"
    ),
    "zone": dict(default="UTC", help="time zone of the hour feature"),
    "train-ratio": dict(
        type=float,
        default=DEFAULT_TRAIN_RATIO,
        help="1 trains on all rows without validation",
    ),
    "synthetic-ratio": dict(
        type=float,
        default=DEFAULT_SYNTHETIC_RATIO,
        help="synthetic positives per real one",
    ),
    "moment-weight": dict(
        type=float,
        help="how strongly synthetic rows must match the real moments; 0 not at all",
    ),
    "discriminator-period": dict(
        type=int, help="let the discriminator learn in only one of so many epochs"
    ),
    "map-features": dict(
        action=argparse.BooleanOptionalAction,
        help="map features into the synthesizer's range",
    ),
    "max-batch-size": dict(
        type=int, help="most positives per update within a shard (default: no limit)"
    ),
    "window": dict(type=int, help="largest distance between co-occurring tokens"),
    "dimensions": dict(type=int, help="values per word vector"),
    "code-widths": dict(
        type=int,
        nargs="+",
        default=AutoencoderSettings.code_widths,
        help="encoder layer widths",
    ),
    "untied": dict(action="store_true", help="give the decoder weights of its own"),
    "epochs": dict(type=int, help="most passes over the training rows"),
    "batch-size": dict(type=int, help="rows per update within a shard"),
    "steps-per-round": dict(
        type=int, help="updates within a shard before the shards are averaged"
    ),
    "learning-rate": dict(type=float),
    "patience": dict(
        type=int, help="epochs without gain before stopping; 0 never stops early"
    ),
    "seed": dict(type=int, default=DEFAULT_SEED),
}


def load(spark: SparkSession, args: Namespace) -> None:
    """Add log files that are not loaded yet to the log table."""
    LogTable.at(spark, args.log).load_files(args.source, args.files, args.strict)


def word_vectors(spark: SparkSession, args: Namespace) -> None:
    """Learn GloVe word vectors."""
    train_word_vectors(
        *_load_log_and_models(spark, args), _apply_overrides(GloveSettings(), args)
    )


def text_encoder(spark: SparkSession, args: Namespace) -> None:
    """Train the text encoder of one target."""
    log_df, models = _load_log_and_models(spark, args)
    schedule = _apply_overrides(TEXT_ENCODER_SCHEDULE, args)
    train_text_encoder(
        log_df,
        load_or_train_vectors(log_df, models),
        models,
        args.target,
        args.train_ratio,
        schedule,
    )


def clusters(spark: SparkSession, args: Namespace) -> None:
    """Pretrain the autoencoder unless it is saved, then learn the text clusters."""
    log_df, models = _load_log_and_models(spark, args)
    schedule = replace(AutoencoderSettings.schedule, seed=args.seed)
    settings = AutoencoderSettings(
        tuple(args.code_widths), not args.untied, args.train_ratio, schedule=schedule
    )
    job = ClusterPretraining(
        log_df, load_or_train_vectors(log_df, models), models, settings
    )
    job.train_clusters(schedule=_apply_overrides(CLUSTER_SCHEDULE, args))


def synthesizer(spark: SparkSession, args: Namespace) -> None:
    """Train the synthesizer of positive rows for one target and text model."""
    schedule = _apply_overrides(SYNTHESIZER_SCHEDULE, args)
    gan_settings = _apply_overrides(GameRules(), args)
    train_synthesizer(
        _prepare_training_set(spark, args), args.target, schedule, gan_settings
    )


def classifier(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier of one target, by default with the rows of its saved synthesizer."""
    training_set = _prepare_training_set(spark, args)
    oversampling = Oversampling.plan(training_set, args.target, args.synthetic_ratio)
    train_classifiers(
        training_set,
        [args.target],
        _apply_overrides(CLASSIFIER_SCHEDULE, args),
        oversampling,
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Train whichever stages no longer fit the stored log, with default settings."""
    log_df, models = _load_log_and_models(spark, args)
    update_models(
        log_df,
        _language_ranks(args),
        models,
        args.target,
        args.text_model,
        args.synthetic_ratio,
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score log files, with or without labels, and write the prediction file."""
    predictor = Predictor.load(
        ModelFolder.at(spark, args.models), [args.target], args.text_model, args.variant
    )
    with VersionedFolder(spark, f"{args.output}/lines").new_version() as version:
        log_df = load_delivery(
            args.source,
            args.files,
            LogTable.at(spark, f"{version.path}/scoring", labelled=False),
        )
    predictor.write_files(log_df, args.output)


def run(spark: SparkSession, args: Namespace) -> None:
    """Do everything with default settings: load files, train what is not saved yet, and score other files."""
    models = ModelFolder.at(spark, args.models)
    pipeline = Recipe(
        models,
        _language_ranks(args),
        args.target,
        args.text_model,
        args.synthetic_ratio,
    )
    pipeline.run(args.source, args.train_files, args.score_files, args.output)


_TRAINING_OPTIONS = ("log", "files", "models", "epochs", "learning-rate", "seed")
_NETWORK_OPTIONS = (*_TRAINING_OPTIONS, "batch-size", "steps-per-round", "train-ratio")
_MODEL_OPTIONS = ("target", "text-model", "languages")
_FEATURE_OPTIONS = (*_MODEL_OPTIONS, "zone")
_GAN_OPTIONS = (
    "discriminator-period",
    "moment-weight",
    "map-features",
    "max-batch-size",
)
COMMANDS = {
    load: ("source", "files", "log", "strict"),
    word_vectors: (*_TRAINING_OPTIONS, "window", "dimensions"),
    text_encoder: (*_NETWORK_OPTIONS, "target", "patience"),
    clusters: (*_NETWORK_OPTIONS, "code-widths", "untied", "patience"),
    synthesizer: (*_NETWORK_OPTIONS, *_FEATURE_OPTIONS, *_GAN_OPTIONS, "patience"),
    classifier: (*_NETWORK_OPTIONS, *_FEATURE_OPTIONS, "patience", "synthetic-ratio"),
    update: ("log", "files", "models", *_MODEL_OPTIONS, "synthetic-ratio"),
    predict: ("source", "files", "models", "target", "text-model", "variant", "output"),
    run: (
        "source",
        "train-files",
        "score-files",
        "models",
        *_MODEL_OPTIONS,
        "synthetic-ratio",
        "output",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ripplecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ripplecast").setLevel(logging.INFO)
    args.command(build_session(f"ripplecast {args.command.__name__}"), args)


def _load_log_and_models(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, ModelFolder]:
    return LogTable.at(spark, args.log).rows(args.files), ModelFolder.at(
        spark, args.models
    )


def _language_ranks(args: Namespace) -> dict[str, int]:
    return {language: rank for rank, language in enumerate(reversed(args.languages), 1)}


def _prepare_training_set(spark: SparkSession, args: Namespace) -> TrainingSet:
    (df, models), ranks = _load_log_and_models(spark, args), _language_ranks(args)
    return TrainingSet.prepare(
        df,
        ranks,
        models,
        [args.target],
        args.text_model,
        train_ratio=args.train_ratio,
        seed=args.seed,
        zone=args.zone,
    )


def _apply_overrides[Settings](defaults: Settings, args: Namespace) -> Settings:
    """Return a copy of ``defaults`` with command-line overrides applied."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )
