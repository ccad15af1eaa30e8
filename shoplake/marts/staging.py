"""Staging layer: conforms each raw table to a fixed schema without filtering any rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoplake.sources.schemas import MONEY_TYPE, SHOP_TABLES, Columns, conform

STAGING_PREFIX = "stg_"

# Tables whose staging schema drops or reorders source columns.
_SELECTED_COLUMNS = {
    "events": ("event_id", "customer_id", "event_type", "event_ts"),
    "support_tickets": (
        "ticket_id",
        "customer_id",
        "priority",
        "status",
        "issue_type",
        "created_at",
        "resolved_at",
    ),
}

STAGED_TABLES: Mapping[str, Columns] = {
    table: {
        name: "double" if columns[name] == MONEY_TYPE else columns[name]
        for name in _SELECTED_COLUMNS.get(table, columns)
    }
    for table, columns in SHOP_TABLES.items()
}


def stage_table(table: str, raw_df: DataFrame) -> DataFrame:
    """Conform a raw table to its staging schema, raising an error if a source column is missing."""
    return conform(raw_df, STAGED_TABLES[table], f"The raw table {table}")
