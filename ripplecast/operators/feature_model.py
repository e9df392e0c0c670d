"""Feature pipeline that turns a log row into 16 scaled numeric features, 8 indicators and a sentence vector."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.tabular import (
    INDICATOR_FEATURES,
    NUMERIC_FEATURES,
    tabular_features,
)
from ripplecast.functions.vectors import numbered_names, vector_of
from ripplecast.operators.categories import Categories
from ripplecast.operators.scaling import Quartiles, RobustScaler
from ripplecast.operators.text_models import TextModel, get_text_model_class
from ripplecast.session import run_concurrently
from ripplecast.sources.versions import Version


def numeric_features(
    log: DataFrame, language_ranks: Mapping[str, int], timezone: str = "UTC"
) -> DataFrame:
    """Return the unscaled ``NUMERIC_FEATURES`` for each row."""
    features = tabular_features(log, language_ranks, timezone)
    return log.select(*(features[name].alias(name) for name in NUMERIC_FEATURES))


@dataclass(frozen=True)
class FeatureModel:
    """All preprocessing fitted before the classifier. A row's features never depend on labels or other rows.

    ``tweet_types`` encodes the types seen in training. The features do not depend on it, so it is
    evaluated lazily, when saved or used.
    """

    language_ranks: Mapping[str, int]
    zone: str
    scaler: RobustScaler
    tweet_types: Categories
    text: TextModel

    @classmethod
    def fit(
        cls,
        log: DataFrame,
        language_ranks: Mapping[str, int],
        fit_text: Callable[[], TextModel],
        timezone: str = "UTC",
    ) -> "FeatureModel":
        """Fit the tabular statistics on ``log`` while ``fit_text`` builds the text model concurrently."""
        scaler, text_model = run_concurrently(
            log.sparkSession,
            lambda: RobustScaler.fit(
                numeric_features(log, language_ranks, timezone), NUMERIC_FEATURES
            ),
            fit_text,
        )
        return cls(
            language_ranks,
            timezone,
            scaler,
            Categories.of(log, "tweet_type"),
            text_model,
        )

    @property
    def names(self) -> list[str]:
        return [
            *NUMERIC_FEATURES,
            *INDICATOR_FEATURES,
            *numbered_names("text", self.text.width),
        ]

    def transform(self, log: DataFrame) -> DataFrame:
        """Add a ``features`` array in the order of ``names``. Missing values are filled with 0."""
        raw_cols = {
            f"_{name}": value
            for name, value in tabular_features(
                log, self.language_ranks, self.zone
            ).items()
        }
        scaled = [self.scaler.scaled_sql(name, f"_{name}") for name in NUMERIC_FEATURES]
        tabular = vector_of(
            f"coalesce({value}, 0)"
            for value in scaled + [f"_{name}" for name in INDICATOR_FEATURES]
        )
        # The explode stops Spark from fusing this step with later ones, which would be too large for the JVM to compile.
        tabular_df = log.withColumns(raw_cols).select(
            *log.columns, F.explode(F.array(tabular)).alias("_tabular")
        )
        return self.text.transform(tabular_df).select(
            *log.columns, F.concat("_tabular", "text_vector").alias("features")
        )

    def save(self, version: Version) -> None:
        run_concurrently(
            version.spark,
            lambda: self.text.save(version),
            lambda: version.write("tweet_types", self.tweet_types.table),
        )
        version.details["features"] = {
            "text_model": self.text.name,
            "language_ranks": dict(self.language_ranks),
            "zone": self.zone,
            "quartiles": {
                name: quartiles._asdict()
                for name, quartiles in self.scaler.quartiles.items()
            },
        }

    @classmethod
    def load(cls, version: Version) -> "FeatureModel":
        metadata = version.details["features"]
        return cls(
            metadata["language_ranks"],
            metadata["zone"],
            RobustScaler(
                {
                    name: Quartiles(**quartiles)
                    for name, quartiles in metadata["quartiles"].items()
                }
            ),
            Categories(version.read("tweet_types")),
            get_text_model_class(metadata["text_model"]).load(version),
        )
