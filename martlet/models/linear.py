"""Train, store and apply linear models with high-cardinality id features such as the seller.

Ids are target-encoded: each is replaced by its *effect*, the mean deviation of its training targets
from the global mean, shrunk towards zero when it has few examples. Effects are stored in tables and
joined, so id cardinality is unbounded; only the few model weights are collected to the driver. A
stored model consists of a weights table and one effects table per id column.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.errors import MartletError
from martlet.functions.numbers import clip_at_zero
from martlet.operators.frames import from_records
from martlet.operators.joins import lookup_join
from martlet.session import run_concurrently
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Snapshot, Transaction

# Smoothing pseudo-count: each effect includes this many extra examples with zero deviation.
_SHRINKAGE = 5
_INTERCEPT = "intercept"
# The linear predictor is clipped to this magnitude so that its exponential is always finite.
_LINEAR_LIMIT = 30


class MissingModelError(MartletError):
    """Raised when predicting with a model that has not been trained."""


@dataclass(frozen=True)
class Family:
    """A model family: its label-to-``target`` transform, ``prediction`` transform and estimator."""

    target: Callable[[Column], Column]
    prediction: Callable[[Column], Column]
    estimator: Callable[[], Estimator]


# Predicts the probability of a binary label.
LOGISTIC = Family(
    target=lambda label: label.cast("double"),
    prediction=lambda raw_score: 1 / (1 + F.exp(-raw_score)),
    estimator=partial(LogisticRegression, family="binomial", regParam=1e-3, tol=1e-4),
)
# Durations and costs are fitted on a log scale to limit the influence of outliers.
LOG_LINEAR = Family(
    target=lambda label: F.log1p(clip_at_zero(label)),
    prediction=lambda raw_score: clip_at_zero(F.expm1(raw_score)),
    estimator=partial(LinearRegression, solver="normal", regParam=1e-4),
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model over examples identified by ``key``, each with one or more *observations*.

    Observations contain the ``ids`` columns and a ``label`` that is constant within an example.
    ``features`` returns named expressions, which may reference ``<id>_effect``; null features are
    filled with 0. If an example can have several observations (``is_grouped``), the features must
    be aggregate expressions.
    """

    name: str
    key: tuple[str, ...]
    ids: tuple[str, ...]
    features: Callable[[], Mapping[str, Column]]
    family: Family
    is_grouped: bool = True

    def train(self, txn: Transaction, observations: DataFrame) -> None:
        """Train on the labelled ``observations`` and store the model. Scans the input repeatedly."""
        target = self.family.target(F.col("label"))
        labelled = observations.filter("label IS NOT NULL")
        mean = labelled.agg(F.avg(target)).first()[0]
        centred = labelled.withColumn("deviation", target - (mean or 0.0))
        jobs = (
            partial(self._store_effects, txn, centred, id_col) for id_col in self.ids
        )
        run_concurrently(txn.spark, jobs)

        weights = {_INTERCEPT: 0.0} if mean is None else self._fit(txn, centred, target)
        records = [
            {"feature": name, "weight": float(weight)}
            for name, weight in weights.items()
        ]
        weights_df = from_records(txn.spark, records, "feature STRING, weight DOUBLE")
        txn.replace(f"{self.name}_weights", weights_df)

    def predict(self, snapshot: Snapshot, observations: DataFrame) -> DataFrame:
        """Return each example's ``key``, ``label`` and ``prediction`` using the stored model."""
        if not snapshot.has(f"{self.name}_weights"):
            raise MissingModelError(
                f"no {self.name} model is stored in {snapshot.location}"
            )
        weights = dict(snapshot.read(f"{self.name}_weights").collect())
        raw_score = F.lit(weights.pop(_INTERCEPT))
        for feature, weight in weights.items():
            raw_score += F.col(feature) * weight
        clipped_score = F.greatest(
            F.least(raw_score, F.lit(_LINEAR_LIMIT)), F.lit(-_LINEAR_LIMIT)
        )
        effect = F.col("total") / (F.col("examples") + _SHRINKAGE)
        return self._examples(snapshot, observations, effect).select(
            *self.key,
            "label",
            self.family.prediction(clipped_score).alias("prediction"),
        )

    def _store_effects(self, txn: Transaction, centred: DataFrame, id_col: str) -> None:
        deviations = centred.select(*self.key, id_col, "deviation").filter(
            F.isnotnull(id_col)
        )
        deduplicated = deviations.distinct() if self.is_grouped else deviations
        effect_stats = deduplicated.groupBy(id_col).agg(
            F.sum("deviation").alias("total"), F.count("*").alias("examples")
        )
        txn.replace(f"{self.name}_{id_col}_effects", effect_stats)

    def _fit(
        self, txn: Transaction, centred: DataFrame, target: Column
    ) -> dict[str, float]:
        # Use leave-one-out encoding; target leakage would make the model overweight the effects.
        effect = (F.col("total") - F.col("deviation")) / (
            F.col("examples") - 1 + _SHRINKAGE
        )
        examples = materialize(self._examples(txn, centred, effect).drop(*self.key))
        feature_names = [name for name in examples.columns if name != "label"]
        feature_vector = array_to_vector(F.array(feature_names))
        model = self.family.estimator().fit(
            examples.select(feature_vector.alias("features"), target.alias("label"))
        )
        return dict(zip(feature_names, model.coefficients)) | {
            _INTERCEPT: model.intercept
        }

    def _examples(
        self, snapshot: Snapshot, observations: DataFrame, effect: Column
    ) -> DataFrame:
        for id_col in self.ids:
            observations = (
                lookup_join(
                    observations,
                    snapshot.read(f"{self.name}_{id_col}_effects"),
                    [id_col],
                )
                .withColumn(f"{id_col}_effect", effect)
                .drop("total", "examples")
            )
        feature_cols = (
            F.zeroifnull(feature.cast("double")).alias(name)
            for name, feature in self.features().items()
        )
        if self.is_grouped:
            return observations.groupBy(*self.key, "label").agg(*feature_cols)
        return observations.select(*self.key, "label", *feature_cols)
