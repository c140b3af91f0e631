"""Named queries that train each model, save it to ``location`` and log its score on held-out data.

If no location is given, the model is saved to a new folder in the shared scratch space.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays
from pyspark.sql.types import StructType

from tillroll import snapshot
from tillroll.models import (
    attribution,
    categories,
    dropouts,
    forecast,
    recommend,
    segments,
)
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.folders import Folder, checkpoint_reliably, new_scratch_location
from tillroll.sources.stored import StoredTable
from tillroll.vocabulary import MATCHED

log = logging.getLogger(__name__)


def segment_stores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster stores into five segments by category mix and save each segment's mean mix."""
    warehouse = Warehouse(spark, data_dir)
    store_segments, profiles = segments.segment_stores(
        warehouse[MATCHED], warehouse["sku"]
    )
    _write_and_read_back(
        profiles,
        segments.SEGMENT_PROFILE,
        location or new_scratch_location(spark, "segments"),
    )
    return store_segments


def predict_store_dropouts(
    spark: SparkSession,
    data_dir: str,
    last_known_week: date = snapshot.LAST_TRAINING_WEEK,
    location: str | None = None,
) -> DataFrame:
    """Return each reporting store's risk of missing a delivery in the next four weeks, with the actual outcome.

    Each run saves its model in a new numbered folder under ``location``.
    """
    result = dropouts.predict_dropouts(
        Warehouse(spark, data_dir)[MATCHED], last_known_week
    )
    if result.model:
        model_dir = Folder(spark, location or new_scratch_location(spark, "dropouts"))
        latest_version = max(map(int, model_dir.names("[0-9]" * 6)), default=0)
        result.model.save(f"{model_dir.uri}/{latest_version + 1:06d}")
    log.info(
        "Dropout risk: area under the ROC curve on the held-out weeks is %s",
        result.area_under_roc(),
    )
    return result.risks


def forecast_submitter_volume(
    spark: SparkSession,
    data_dir: str,
    last_known_week: date = snapshot.LAST_TRAINING_WEEK,
    location: str | None = None,
) -> DataFrame:
    """Return each submitter's forecast and actual listing counts for the next four weeks and save the weights."""
    volumes = checkpoint_reliably(
        forecast.compute_weekly_volumes(Warehouse(spark, data_dir)[MATCHED])
    )
    weights = forecast.fit_weights(volumes, last_known_week)
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    weights_df = spark.range(1, numPartitions=1).select(
        explode(weight_map).alias(*forecast.WINDOW_WEIGHT.names)
    )
    _write_and_read_back(
        weights_df,
        forecast.WINDOW_WEIGHT,
        location or new_scratch_location(spark, "forecast"),
    )

    forecasts = checkpoint_reliably(
        forecast.forecast_volumes(volumes, weights, last_known_week)
    )
    mae = forecast.mean_absolute_error(forecasts)
    log.info("Volume forecast: mean absolute error on the held-out weeks is %s", mae)
    return forecasts


def recommend_own_materials(
    spark: SparkSession,
    data_dir: str,
    history_end: date = snapshot.YEAR_START,
    location: str | None = None,
) -> DataFrame:
    """Recommend five own products that each store does not yet report and save the recommendations."""
    warehouse = Warehouse(spark, data_dir)
    model = recommend.Recommender(warehouse[MATCHED], warehouse["sku"], history_end)
    location = location or new_scratch_location(spark, "recommendations")
    recommendations = _write_and_read_back(
        model.recommendations(), recommend.RECOMMENDATION, location
    )
    hit_counts = model.stores_hit(recommendations), model.stores_hit(
        model.best_sellers()
    )
    log.info(
        "Recommendations: %d stores took one up, against %d for the best sellers",
        *hit_counts,
    )
    return recommendations


def suggest_material_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each scanned material that is missing from the catalogue."""
    warehouse = Warehouse(spark, data_dir)
    return categories.suggest_categories(
        warehouse.lines, warehouse.material_roles, warehouse["company"]
    )


def attribute_storeless_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each unmatched line without a store to its submitter's most likely store."""
    return attribution.attribute_storeless_lines(Warehouse(spark, data_dir).lines)


def _write_and_read_back(df: DataFrame, schema: StructType, location: str) -> DataFrame:
    table = StoredTable.open_or_create(df.sparkSession, location, schema)
    table.replace(df.to(schema))
    return table.read()
