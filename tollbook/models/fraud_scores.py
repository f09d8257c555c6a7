"""A logistic regression classifier that detects fraudulent phones from their traffic."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import (
    clamp_non_negative,
    extract_endpoints,
    is_not_blank,
    is_billable,
    is_call,
    is_completed,
    is_outgoing,
    net_duration,
)
from tollbook.models.features import share_of, usage_aggregates
from tollbook.operators.cleaning import deduplicate_records
from tollbook.sources.store import Store

FEATURES = (
    "log_records",
    "sms_share",
    "out_share",
    "night_share",
    "failed_share",
    "abroad_share",
    "one_ring_share",
    "fanout",
    "log_addresses",
    "log_talk",
)

_MODEL = "fraud_model"
_ONE_RING_SECONDS = 5
# Round the weights so that scores do not depend on task completion order.
_WEIGHT_DIGITS = 6

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression coefficients and the ROC AUC on the holdout set."""

    intercept: float
    weights: dict[str, float]
    held_out_auc: float | None = None

    def score(self) -> Column:
        """Return the fraud probability for a row from `build_phone_features`."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, store: Store) -> None:
        """Save the model to a store for scoring future traffic."""
        with store.transaction() as txn:
            txn.notes[_MODEL] = asdict(self)

    @classmethod
    def load(cls, store: Store) -> "FraudModel":
        """Load the most recently saved model from a store."""
        return cls(**store.begin().notes[_MODEL])


def build_phone_features(records: DataFrame) -> DataFrame:
    """Return one row per phone with its `FEATURES` and a `held_out` flag for the holdout set."""
    traffic = deduplicate_records(
        records.filter(is_not_blank("un")),
        "un",
        "type",
        "dir",
        "starttime",
        F.when(is_outgoing(), dialled_number(F.col("bn"))).alias("dialled"),
        F.when(is_outgoing(), extract_endpoints(F.col("log"))["src_ip"]).alias(
            "address"
        ),
        (~is_billable()).alias("failed"),
        (is_call() & is_outgoing() & (F.col("duration") < _ONE_RING_SECONDS)).alias(
            "one_ring"
        ),
        F.when(is_call() & is_completed(), clamp_non_negative(net_duration())).alias(
            "talk"
        ),
    )
    return (
        traffic.groupBy("un")
        .agg(
            *usage_aggregates(),
            F.ln(F.count("*")).alias("log_records"),
            share_of(F.col("failed")).alias("failed_share"),
            share_of(F.length("dialled") > codes.TRUNK_NUMBER_LENGTH).alias(
                "abroad_share"
            ),
            share_of(F.col("one_ring")).alias("one_ring_share"),
            (F.count_distinct("dialled") / (F.count("dialled") + 1)).alias("fanout"),
            F.log1p(F.count_distinct("address")).alias("log_addresses"),
            F.log1p(F.zeroifnull(F.avg("talk"))).alias("log_talk"),
        )
        .select(
            "un",
            F.right("un", F.lit(1)).isin("0", "1", "2").alias("held_out"),
            *FEATURES,
        )
    )


def train(features: DataFrame, labels: DataFrame) -> FraudModel:
    """Fit the model on the labelled training phones and evaluate it on the holdout set.

    If the training set lacks either class, fitting is skipped and every score is 0.5.
    """
    valid_labels = labels.filter(F.col("is_fraud").isin(0, 1)).select(
        F.col("phone").alias("un"), F.col("is_fraud").cast("double").alias("label")
    )
    labelled_df = features.join(valid_labels, "un")
    num_classes = dict(
        labelled_df.groupBy("held_out").agg(F.size(F.collect_set("label"))).collect()
    )
    model = FraudModel(0.0, {})
    if num_classes.get(False) == 2:
        train_df = labelled_df.filter(~F.col("held_out")).select(
            "label", array_to_vector(F.array(*FEATURES)).alias("features")
        )
        lr_model = LogisticRegression(regParam=0.02, tol=1e-4).fit(train_df)
        intercept, *weights = (
            round(float(value), _WEIGHT_DIGITS)
            for value in (lr_model.intercept, *lr_model.coefficients)
        )
        model = FraudModel(intercept, dict(zip(FEATURES, weights)))
    if num_classes.get(True) == 2:
        scores = labelled_df.filter("held_out").select(
            "label", model.score().alias("rawPrediction")
        )
        auc = BinaryClassificationEvaluator(numBins=0).evaluate(scores)
        model = replace(model, held_out_auc=auc)
    logger.info("area under the ROC curve on held-out phones: %s", model.held_out_auc)
    return model
