"""The tip model: training data, features and hyperparameter search space."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripflow.functions.numbers import finite
from tripflow.ml import training
from tripflow.ml.features import FeatureSpec, with_holdout
from tripflow.ml.linear_model import LinearModel
from tripflow.services import YELLOW

TIP_FEATURES = FeatureSpec(
    label="tip_amount",
    numeric=("passenger_count", "trip_distance", "fare_amount", "tolls_amount"),
    categorical=("pulocationid", "dolocationid", "payment_type"),
)
# Feature table schema. Ids and codes are strings so they are not treated as numeric features.
FEATURE_COLUMNS = {
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "string",
    "dolocationid": "string",
    "payment_type": "string",
    "fare_amount": "double",
    "tolls_amount": "double",
    "tip_amount": "double",
}
TRIP_KEY = ("vendorid", YELLOW.pickup)

# Search space for the regularisation penalties.
L1_RANGE = (0.0, 20.0)
L2_CHOICES = (0.0, 0.1, 1.0, 10.0)


def _cast_feature_columns(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: col(name).cast(dtype) for name, dtype in FEATURE_COLUMNS.items()}
    )


def build_feature_table(trips: DataFrame) -> DataFrame:
    """Select the seven features and the tip for every trip with a non-zero fare."""
    return _cast_feature_columns(trips.filter(col("fare_amount") != 0)).select(
        *FEATURE_COLUMNS
    )


def prepare_features(trips: DataFrame) -> DataFrame:
    """Cast the feature columns to the model's types and replace non-finite values with null."""
    double_cols = [name for name, dtype in FEATURE_COLUMNS.items() if dtype == "double"]
    return _cast_feature_columns(trips).withColumns(
        {name: finite(col(name)) for name in double_cols}
    )


def get_labelled_trips(yellow: DataFrame) -> DataFrame:
    """Return model inputs for the yellow trips with a finite tip and a finite, non-zero fare."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    is_labelled = (fare != 0) & finite(fare).isNotNull() & finite(tip).isNotNull()
    return prepare_features(yellow.filter(is_labelled))


def split_trips(yellow: DataFrame, **holdout_options: float) -> DataFrame:
    """Split the labelled trips, holding out 20% by default. Duplicate trips share a split.

    Here and below, ``holdout_options`` are passed to :func:`~tripflow.ml.features.with_holdout`.
    """
    return with_holdout(get_labelled_trips(yellow), TRIP_KEY, **holdout_options)


def train_tip_model(
    yellow: DataFrame,
    limits: training.TrainingLimits = training.DEFAULT_LIMITS,
    **holdout_options: float,
) -> LinearModel:
    return training.train(
        split_trips(yellow, **holdout_options), TIP_FEATURES, limits=limits
    )


def tune_tip_model(
    yellow: DataFrame,
    trials: int = 5,
    at_once: int = 2,
    limits: training.TrainingLimits = training.DEFAULT_LIMITS,
    **holdout_options: float,
) -> training.TuningResult:
    penalties = training.sample_penalties(trials, L1_RANGE, L2_CHOICES)
    return training.tune(
        split_trips(yellow, **holdout_options), TIP_FEATURES, penalties, at_once, limits
    )
