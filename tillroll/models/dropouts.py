"""Predict the risk that a store is missing from one of its submitter's next four weekly deliveries.

History is split into four-week periods. Each store seen in a period is one example, labelled from the following
period. The features compare the weeks in which the store appeared with the weeks its submitter delivered.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    lit,
    log,
    min_by,
    size,
    struct,
)

from tillroll.functions.logic import is_active_and_not_null
from tillroll.models.training import repartition_deterministically, week_number
from tillroll.operators.joins import prepare_lookup, allow_skew_split
from tillroll.sources.folders import checkpoint_reliably
from tillroll.vocabulary import STORE_WEEK_KEY

PERIOD_WEEKS = 4
FEATURES = ["log_miss_rate", "recent_miss_rate", "missed_since_seen", "share_of_chain"]

_RECENT_WEEKS = 13


@dataclass(frozen=True)
class DropoutRisks:
    """``risks`` holds each current store's predicted risk and the outcome observed in later data so far.

    ``model`` is None unless the training data contains both classes. Every store then gets the smoothed base rate.
    """

    risks: DataFrame
    model: PipelineModel | None

    def area_under_roc(self) -> float | None:
        if self.risks.select("dropped_out").distinct().count() < 2:
            return None
        predictions = self.risks.withColumn("label", col("dropped_out").cast("double"))
        return BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(predictions)


def predict_dropouts(matched: DataFrame, last_known_week: date) -> DropoutRisks:
    """Train on labels known by ``last_known_week`` (a Saturday) and score stores seen in the four weeks up to it."""
    examples = build_dropout_examples(matched, last_known_week)
    training = repartition_deterministically(
        examples.where("period_end < 0"), "store_id", "period_end"
    )
    current = examples.where("period_end = 0")

    dropout_count, example_count = training.agg(
        count_if("dropped_out"), count("*")
    ).first()
    if 0 < dropout_count < example_count:
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.01),
        ]
        model = Pipeline(stages=stages).fit(
            training.withColumn("label", col("dropped_out").cast("double"))
        )
        current = model.transform(current)
        risk = vector_to_array("probability")[1]
    else:
        model = None
        risk = lit((dropout_count + 1) / (example_count + 2))
    # Round because the trailing digits depend on task completion order during training.
    return DropoutRisks(
        current.select(
            "store_id", "submitter", "dropped_out", F.round(risk, 6).alias("risk")
        ),
        model,
    )


def build_dropout_examples(matched: DataFrame, last_known_week: date) -> DataFrame:
    """Build one row per store and observed period. Only the ``dropped_out`` label uses data after ``period_end``."""
    store_weeks = checkpoint_reliably(
        matched.where(is_active_and_not_null(*STORE_WEEK_KEY))
        .select("submitter", "store_id", week_number(last_known_week).alias("week"))
        .distinct()
    )
    delivered_weeks = allow_skew_split(
        store_weeks.groupBy("submitter").agg(collect_set("week").alias("delivered"))
    )
    store_periods = (
        store_weeks.groupBy(
            "store_id",
            (ceil(col("week") / PERIOD_WEEKS) * PERIOD_WEEKS).alias("period_end"),
        )
        .agg(
            min_by("submitter", struct(-col("week"), "submitter")).alias("submitter"),
            F.max("week").alias("last_seen"),
            collect_set("week").alias("seen"),
        )
        .withColumn(
            "seen", flatten(collect_list("seen").over(Window.partitionBy("store_id")))
        )
        .where("period_end <= 0")
        .join(delivered_weeks, "submitter")
        .withColumns(
            {"missed": array_except("delivered", "seen"), "opened": array_min("seen")}
        )
    )
    period_end = col("period_end")
    first_seen = col("opened")
    recent_start = greatest(first_seen, period_end - _RECENT_WEEKS + 1)
    counts = store_periods.select(
        "store_id",
        "submitter",
        "period_end",
        (_count_weeks("missed", period_end + 1, period_end + PERIOD_WEEKS) > 0).alias(
            "dropped_out"
        ),
        _count_weeks("delivered", first_seen, period_end).alias("due"),
        _count_weeks("missed", first_seen, period_end).alias("misses"),
        _count_weeks("delivered", recent_start, period_end).alias("recently_due"),
        _count_weeks("missed", recent_start, period_end).alias("recent_misses"),
        _count_weeks("missed", col("last_seen"), period_end).alias("missed_since_seen"),
    )
    return _with_miss_rates(checkpoint_reliably(counts))


def _with_miss_rates(counts: DataFrame) -> DataFrame:
    """Add miss rates. Short histories are noisy, so shrink recent rates towards overall, and store towards chain."""
    chain_keys = ["submitter", "period_end"]
    chain_stats = counts.groupBy(*chain_keys).agg(
        _smoothed_rate(F.sum("misses"), F.sum("due"), lit(0.1), prior_weeks=10).alias(
            "chain_miss_rate"
        ),
        (1 / count("*")).alias("share_of_chain"),
    )
    overall_rate = _smoothed_rate(
        col("misses"), col("due"), col("chain_miss_rate"), prior_weeks=8
    )
    recent_rate = _smoothed_rate(
        col("recent_misses"), col("recently_due"), overall_rate, prior_weeks=4
    )
    rate_columns = {"log_miss_rate": log(overall_rate), "recent_miss_rate": recent_rate}
    return counts.join(prepare_lookup(chain_stats), chain_keys).withColumns(
        rate_columns
    )


def _smoothed_rate(
    missed_weeks: Column, expected_weeks: Column, prior_rate: Column, prior_weeks: int
) -> Column:
    return (missed_weeks + prior_weeks * prior_rate) / (expected_weeks + prior_weeks)


def _count_weeks(weeks_col: str, start_week: Column, end_week: Column) -> Column:
    return size(F.filter(weeks_col, lambda week: week.between(start_week, end_week)))
