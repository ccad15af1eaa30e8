"""Steps downstream of the marts: feature publishing and training of the serving model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoplake.features.offline import OfflineStore
from shoplake.features.views import (
    CUSTOMER_BEHAVIOR,
    CUSTOMER_STATS,
    PRODUCT_STATS,
    TIMESTAMP_COLUMN,
)
from shoplake.ml.model import LARGE_FOREST_CONFIG
from shoplake.ml.registry import MODEL_VERSION
from shoplake.ml.training import (
    SCORED_DATASET,
    TrainingRun,
    TrainingSet,
    train,
    train_and_score,
)
from shoplake.plans.build import MARTS
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake

SOURCE_MARTS = {
    CUSTOMER_STATS: "customer_360",
    CUSTOMER_BEHAVIOR: "customer_behavior",
    PRODUCT_STATS: "product_performance",
}

# Feature folders that retraining overwrites with the values from the model's training dataset.
RETRAINING_FOLDERS = {
    "customer_purchases": (
        "total_orders",
        "lifetime_value",
        "avg_order_value",
        "days_since_last_order",
    ),
    "customer_engagement": ("page_views_30d", "support_tickets", "return_rate"),
}


def publish_and_train(
    lake: Lake, run_id: str | None = None, marts: Mapping[str, DataFrame] | None = None
) -> TrainingRun:
    """Publish the feature views, then train, score and log the model.

    Reads the stored marts unless ``marts`` is provided. The manifest is written last as a commit
    marker: if it contains this run's ID, all outputs were written.
    """
    marts = marts or {name: lake.analytics.table(name).read() for name in MARTS}
    sources = {view: marts[name] for view, name in SOURCE_MARTS.items()}
    row_counts = OfflineStore(lake).publish(sources)
    run = train_and_score(lake, marts["churn_training_dataset"], run_id)
    lake.manifest.write_json(
        {
            "run_id": run.run_id,
            "features": {
                name: {"path": (lake.features / name).path, "rows": row_count}
                for name, row_count in row_counts.items()
            },
            "model": run.model_path,
            "scored_dataset": (lake.snapshots / SCORED_DATASET).path,
        }
    )
    return run


def retrain(lake: Lake) -> TrainingRun:
    """Republish features from the stored training mart and train a larger forest for serving.

    The train/test split is stratified, so the test metrics stay valid under class imbalance.
    """
    training_df = lake.analytics.table("churn_training_dataset").read()
    store = OfflineStore(lake)

    def republish_features(name: str) -> None:
        store.overwrite(
            name,
            training_df.select(
                "customer_id", TIMESTAMP_COLUMN, *RETRAINING_FOLDERS[name]
            ),
        )

    run_concurrently(lake.spark, republish_features, RETRAINING_FOLDERS)
    training_set = TrainingSet.prepare(lake, training_df, stratified=True)
    return train(
        lake, training_set, "stratified_forest", LARGE_FOREST_CONFIG, MODEL_VERSION
    )
