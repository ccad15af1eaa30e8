"""Parse, validate and score inference requests, each a JSON payload with one feature tensor.

A valid payload has the following structure; additional keys are allowed::

    {"inputs": [{"datatype": "FP64", "shape": [n, width], "data": [[1, 2.5, ...], ...]}]}

An invalid request produces a response with an error message instead of raising an exception.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import is_finite
from shoplake.marts.customers import MODEL_FEATURES
from shoplake.ml.model import ChurnModel

_PAYLOAD_SCHEMA = (
    "array<struct<"
    "inputs: array<struct<datatype: string, shape: array<double>, data: array<array<double>>>>, "
    "end_mark: bigint>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_requests(
    requests: DataFrame, num_features: int = len(MODEL_FEATURES)
) -> DataFrame:
    """Deduplicate and parse requests into one row per feature vector.

    An invalid request yields a single row with an ``error``. The output columns are
    ``request_id``, ``received_at``, ``instance_index`` (zero-based, or -1 for an invalid request),
    ``is_valid``, ``features`` and ``error``.
    """
    # Spark's JSON parser ignores trailing content after a complete value. To detect it, wrap the
    # payload in an array with a sentinel as the second element and check that the sentinel parses.
    sentinel = F.xxhash64("payload")
    wrapped_payload = F.format_string('[%s,{"end_mark":%d}]', "payload", sentinel)
    documents = F.col("documents")
    is_well_formed = (F.size(documents) == 2) & (
        F.get(documents, 1)["end_mark"] == sentinel
    )
    inputs = F.when(is_well_formed, F.get(documents, 0)["inputs"])
    instances = F.when(F.col("error").isNull(), F.get("inputs", 0)["data"])
    return (
        requests.dropDuplicates(["request_id"])
        .withColumn(
            "documents",
            F.from_json(wrapped_payload, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("inputs", inputs)
        .withColumn("error", _first_validation_error(F.col("inputs"), num_features))
        .select("*", F.posexplode_outer(instances).alias("position", "features"))
        .select(
            "request_id",
            "received_at",
            F.coalesce("position", F.lit(-1)).alias("instance_index"),
            F.col("error").isNull().alias("is_valid"),
            "features",
            "error",
        )
    )


def named_features(names: Sequence[str]) -> dict[str, Column]:
    """Map each feature name to the element at the same index of the ``features`` array."""
    return {name: F.get("features", index) for index, name in enumerate(names)}


def score_instances(model: ChurnModel, requests: DataFrame) -> DataFrame:
    """Decode requests and add the model's ``prediction``, which is null for invalid requests."""
    decoded_df = decode_requests(requests, len(model.features))
    scored_df = model.score(decoded_df.withColumns(named_features(model.features)))
    return scored_df.select(*decoded_df.drop("error").columns, "prediction", "error")


def respond(model: ChurnModel, requests: DataFrame) -> DataFrame:
    """Return one row per distinct request, with ``predictions`` in payload order or ``error``."""
    sorted_instances = F.sort_array(
        F.collect_list(F.struct("instance_index", "prediction"))
    )
    return (
        score_instances(model, requests)
        .groupBy("request_id", "received_at", "is_valid", "error")
        .agg(
            F.count("prediction").cast("int").alias("instance_count"),
            F.when(F.col("is_valid"), sorted_instances["prediction"]).alias(
                "predictions"
            ),
        )
        .select(
            "request_id",
            "received_at",
            "is_valid",
            "instance_count",
            "predictions",
            "error",
        )
    )


def _first_validation_error(inputs: Column, num_features: int) -> Column:
    """Return the message of the first failed check on ``inputs``, or null if all checks pass."""
    tensor = F.get(inputs, 0)
    data = tensor["data"]
    row_count = F.size(tensor["data"])

    def is_valid_feature_vector(row: Column) -> Column:
        return (F.size(row) == num_features) & F.forall(row, is_finite)

    checks = {
        "the payload is not a JSON object with a list of input tensors": inputs.isNotNull(),
        "there must be exactly one input tensor": F.size(inputs) == 1,
        "the datatype must be FP64": tensor["datatype"] == "FP64",
        f"the data must be one or more lists of {num_features} finite numbers": (
            (row_count >= 1) & F.forall(data, is_valid_feature_vector)
        ),
        "the shape does not match the data": tensor["shape"]
        == F.array(row_count, F.lit(float(num_features))),
    }
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), message) for message, check in checks.items())
    )
