"""Declared input schemas and schema validation helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shoplake.errors import SchemaError

Columns = Mapping[str, str]

MONEY_TYPE = "decimal(10,2)"

# The eight tables of the shop database. The first column of each is its primary key.
SHOP_TABLES: Mapping[str, Columns] = {
    "customers": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "country": "string",
        "age": "int",
        "signup_date": "date",
        "is_premium": "boolean",
    },
    "products": {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "unit_price": MONEY_TYPE,
        "stock_qty": "int",
    },
    "orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "timestamp_ntz",
        "status": "string",
        "total_amount": MONEY_TYPE,
    },
    "order_items": {
        "item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
    },
    "events": {
        "event_id": "bigint",
        "customer_id": "bigint",
        "event_type": "string",
        "event_ts": "timestamp_ntz",
        "metadata": "string",
    },
    "payments": {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_method": "string",
        "payment_status": "string",
        "amount": MONEY_TYPE,
        "paid_at": "timestamp_ntz",
    },
    "shipments": {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "carrier": "string",
        "shipment_status": "string",
        "shipped_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
    },
    "support_tickets": {
        "ticket_id": "bigint",
        "customer_id": "bigint",
        "issue_type": "string",
        "priority": "string",
        "status": "string",
        "created_at": "timestamp_ntz",
        "resolved_at": "timestamp_ntz",
    },
}

RAW_PREFIX = "raw_"

# All datasets a data directory can contain: raw copies of the tables above, feeds and logs.
DATASETS: Mapping[str, Columns] = {
    **{RAW_PREFIX + name: columns for name, columns in SHOP_TABLES.items()},
    "order_changes": {
        "change_seq": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "sync_date": "date",
        **SHOP_TABLES["orders"],
        "sales_channel": "string",
    },
    "inference_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "prediction_log": {
        "prediction_id": "bigint",
        "experiment": "string",
        "run_name": "string",
        "customer_id": "bigint",
        "scored_at": "timestamp_ntz",
        "score": "double",
        "outcome": "int",
    },
    "metric_samples": {
        "series_id": "bigint",
        "metric": "string",
        "series_labels": "struct<job:string,instance:string,datname:string>",
        "sampled_at": "timestamp_ntz",
        "sample_value": "double",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}

# Declared columns that were added to the source later and may be missing from older files.
OPTIONAL_COLUMNS = ("sales_channel",)

# Maps each declared type to the narrower types that can be upcast to it losslessly.
_NARROWER_TYPES = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def compatible_types(target_type: str) -> tuple[str, ...]:
    """Return ``target_type`` and the types that can be upcast to it losslessly."""
    return (target_type, *_NARROWER_TYPES.get(target_type, ()))


def require_columns(df: DataFrame, required_columns: Iterable[str], label: str) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing from ``df``."""
    if missing := [name for name in required_columns if name not in df.columns]:
        raise SchemaError(f"{label} lacks the columns: {', '.join(missing)}")


def require_types(df: DataFrame, expected_schema: Columns, label: str) -> None:
    """Raise ``SchemaError`` if an expected column present in ``df`` has an incompatible type."""
    mismatches = [
        f"{name} is {dtype}, not {expected_schema[name]}"
        for name, dtype in df.dtypes
        if name in expected_schema
        and dtype not in compatible_types(expected_schema[name])
    ]
    if mismatches:
        raise SchemaError(f"{label} has incompatible columns: {'; '.join(mismatches)}")


def conform(df: DataFrame, expected_schema: Columns, label: str) -> DataFrame:
    """Select and cast the expected columns, in order. Raise ``SchemaError`` if any is missing."""
    require_columns(df, expected_schema, label)
    casts = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in expected_schema.items()
    )
    return df.selectExpr(*casts)
