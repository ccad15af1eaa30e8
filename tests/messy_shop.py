"""Generate small shop datasets full of edge cases. All names, addresses and payloads are synthetic.

Values are drawn from short lists, so ties and boundary values are common. About 10% of nullable
values are null, and foreign keys are skewed: one hot key accounts for a third of the rows.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

CUSTOMERS, PRODUCTS, ORDERS = 60, 14, 300

EDGE_CASE_STRINGS = (
    "Ana",
    "ana",
    " Ana ",
    "",
    " ",
    "NULL",
    '""',
    'say "hi", then\nleave',
    "back\\slash\\",
    "dos\r\nline",
    "bare\rreturn",
    "#hash",
    "Zo\u00eb",
    "Zoe\u0308",
    "\uff21",
    "\U0001f600",
)
AMOUNTS = tuple(map(Decimal, ("-30", "-1", "0", "0.10", "0.20", "10", "19.99", "70")))
NON_FINITE_VALUES = (math.nan, math.inf, -math.inf)

_DAYS_BACK = (
    -2,
    0,
    1,
    7,
    8,
    14,
    15,
    29,
    30,
    31,
    35,
    36,
    43,
    44,
    59,
    60,
    61,
    90,
    335,
    355,
    400,
)
_TIMES_OF_DAY = (
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(days=1, microseconds=-1),
)


class _MessyDataGenerator(random.Random):
    def maybe(self, *values):
        return None if self.random() < 0.1 else self.choice(values)

    def key(self, count: int) -> int | None:
        """Return a hot, regular, orphaned or null foreign key. The last five IDs are never used."""
        return 3 if self.random() < 1 / 3 else self.maybe(*range(-4, count - 5))

    def coded(self, *values: str) -> str | None:
        return self.maybe(*values * 5, values[0].upper(), values[0] + " ", "")

    def moment(self) -> datetime | None:
        day = datetime(2024, 3, 1) - timedelta(days=self.choice(_DAYS_BACK))
        return self.maybe(day + self.choice(_TIMES_OF_DAY))

    def redelivered(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled with duplicates; copies of one row form a third of the result."""
        with_duplicates = rows + self.sample(rows, len(rows) // 10)
        with_duplicates += [rows[0]] * (len(with_duplicates) // 2)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_messy_datasets(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every dataset, keyed by dataset name."""
    dice = _MessyDataGenerator(seed)

    def make_table(key_column: str, count: int, make_row) -> list[dict]:
        rows = [{key_column: row_id, **make_row(dice)} for row_id in range(-2, count)]
        return dice.sample(rows, len(rows))

    return {
        "raw_customers": make_table("customer_id", CUSTOMERS, _generate_customer),
        "raw_products": make_table("product_id", PRODUCTS, _generate_product),
        "raw_orders": make_table("order_id", ORDERS, _generate_order),
        "raw_order_items": make_table("item_id", 500, _generate_order_item),
        "raw_events": make_table("event_id", 900, _generate_event),
        "raw_payments": make_table("payment_id", 300, _generate_payment),
        "raw_shipments": make_table("shipment_id", 200, _generate_shipment),
        "raw_support_tickets": make_table("ticket_id", 40, _generate_ticket),
        "order_changes": dice.redelivered(
            make_table("change_seq", 250, _generate_order_change)
        ),
        "inference_requests": dice.redelivered(make_table("request_id", 60, _request)),
        "prediction_log": dice.redelivered(
            make_table("prediction_id", 400, _generate_prediction)
        ),
        "metric_samples": dice.redelivered(
            [_generate_metric_sample(dice) for _ in range(1500)]
        ),
        "embeddings": make_table("vec_id", 150, _generate_embedding),
    }


def _generate_customer(dice: _MessyDataGenerator) -> dict:
    return {
        "first_name": dice.maybe(*EDGE_CASE_STRINGS),
        "last_name": dice.maybe(*EDGE_CASE_STRINGS),
        "email": dice.coded("a@example.com", f"{dice.randrange(99)}@example.com"),
        "country": dice.maybe(*EDGE_CASE_STRINGS),
        "age": dice.maybe(0, 10, 20, 25, 30, 41, 70, 100),
        "signup_date": dice.maybe(
            date(2020, 5, 5), date(2022, 12, 31), date(2023, 1, 1)
        ),
        "is_premium": dice.maybe(True, False),
    }


def _generate_product(dice: _MessyDataGenerator) -> dict:
    return {
        "name": dice.maybe(*EDGE_CASE_STRINGS),
        "category": dice.coded("garden", "toys"),
        "unit_price": dice.maybe(*AMOUNTS),
        "stock_qty": dice.maybe(-1, 0, 50),
    }


def _generate_order(dice: _MessyDataGenerator) -> dict:
    return {
        "customer_id": dice.key(CUSTOMERS),
        "order_date": dice.moment(),
        "status": dice.coded(
            "completed", "completed", "completed", "returned", "pending"
        ),
        "total_amount": dice.maybe(*AMOUNTS),
    }


def _generate_order_item(dice: _MessyDataGenerator) -> dict:
    return {
        "order_id": dice.key(ORDERS),
        "product_id": dice.key(PRODUCTS),
        "quantity": dice.maybe(-1, 0, 1, 2, 1000),
        "unit_price": dice.maybe(*AMOUNTS),
    }


def _generate_event(dice: _MessyDataGenerator) -> dict:
    event_types = ("checkout", "page_view", "add_to_cart", "support_ticket", "search")
    return {
        "customer_id": dice.key(CUSTOMERS),
        "event_type": dice.coded(*event_types),
        "event_ts": dice.moment(),
        "metadata": dice.maybe("{}"),
    }


def _generate_payment(dice: _MessyDataGenerator) -> dict:
    return {
        "order_id": dice.key(ORDERS),
        "payment_method": dice.coded("card", "wallet"),
        "payment_status": dice.coded("captured", "failed", "refunded"),
        "amount": dice.maybe(*AMOUNTS),
        "paid_at": dice.moment(),
    }


def _generate_shipment(dice: _MessyDataGenerator) -> dict:
    return {
        "order_id": dice.key(ORDERS),
        "carrier": dice.maybe("the only carrier"),
        "shipment_status": dice.coded("pending", "shipped", "delivered", "returned"),
        "shipped_at": dice.moment(),
        "delivered_at": None,
    }


def _generate_ticket(dice: _MessyDataGenerator) -> dict:
    return {
        "customer_id": dice.key(CUSTOMERS),
        "issue_type": dice.coded("wrong_size"),
        "priority": dice.coded("low", "medium", "high"),
        "status": dice.coded("open", "resolved"),
        "created_at": dice.moment(),
        "resolved_at": dice.moment(),
    }


def _generate_order_change(dice: _MessyDataGenerator) -> dict:
    changed_at = datetime(2024, 3, dice.randint(3, 5), dice.choice((0, 12)))
    return {
        **_generate_order(dice),
        "order_id": dice.choice((3, dice.randrange(40), dice.randrange(ORDERS + 40))),
        "change_type": dice.choice(
            ("insert", "update", "update", "delete", "DELETE", "truncate")
        ),
        "changed_at": changed_at,
        "sync_date": changed_at.date() + timedelta(days=dice.choice((1, 1, 2))),
        "sales_channel": dice.maybe("web", "app"),
    }


def _request(dice: _MessyDataGenerator) -> dict:
    data = [
        [dice.choice((0, 1, 2, 0.25, 30, 36.5, 999)) for _ in range(8)]
        for _ in range(3)
    ]
    data = data[: dice.randint(1, 3)]
    valid = json.dumps(
        {"inputs": [{"shape": [len(data), 8], "datatype": "FP64", "data": data}]}
    )
    invalid = (
        "",
        valid[:-3],
        valid.replace("FP64", "FP32"),
        valid.replace("999", "null"),
        f"[{valid}]",
    )
    return {
        "received_at": datetime(2024, 2, 1),
        "payload": dice.maybe(*[valid] * 10, *invalid),
    }


def _generate_prediction(dice: _MessyDataGenerator) -> dict:
    experiment = dice.choice(("x", "x", "y"))
    run_name = dice.choice(("a", "a", "a", "B", "c", "d"))
    timestamps = (
        datetime(2024, 1, 31, 23, 59),
        datetime(2024, 2, 1),
        datetime(2024, 2, 9, 12),
    )
    random_scores = [dice.random() for _ in range(5)]
    score = dice.maybe(
        -0.0, 0.0, 0.5, 0.5, 1.0, 1.5, *NON_FINITE_VALUES, *random_scores
    )
    return {
        "experiment": experiment,
        "run_name": run_name,
        "customer_id": dice.key(CUSTOMERS),
        # Run c has neither a baseline nor a negative outcome, and run d has no score.
        "scored_at": dice.choice(timestamps[1:] if run_name == "c" else timestamps),
        "score": None if run_name == "d" else score,
        "outcome": dice.maybe(1) if run_name == "c" else dice.maybe(-1, 0, 0, 1, 1),
    }


def _generate_metric_sample(dice: _MessyDataGenerator) -> dict:
    metrics = (
        "process_cpu_seconds_total",
        "up",
        "pg_stat_database_numbackends",
        "prometheus_tsdb_head_series",
    )
    series_id = 0 if dice.random() < 1 / 3 else dice.randrange(dice.choice((12, 200)))
    offset = timedelta(
        seconds=15 * dice.randint(-100, 20), microseconds=dice.choice((-1, 0, 0, 1))
    )
    return {
        "series_id": series_id,
        "metric": metrics[series_id % 4],
        "series_labels": dice.maybe({"job": "db", "datname": dice.coded("retail_db")}),
        "sampled_at": datetime(2024, 3, 1) + offset,
        "sample_value": dice.maybe(
            *NON_FINITE_VALUES, *(step / 4 for step in range(-2, 30))
        ),
    }


def _generate_embedding(dice: _MessyDataGenerator) -> dict:
    vector = [dice.gauss(0, 1) for _ in range(64)]
    duplicates = [[0.5, -1.0] * 32] * 8 + [[1.0, -2.0] * 32]
    invalid_vectors = (
        [0.0] * 64,
        vector[1:],
        [],
        *([value, *vector[1:]] for value in (None, *NON_FINITE_VALUES)),
    )
    embedding = dice.maybe(*[vector] * 14, *duplicates, *invalid_vectors)
    return {"embedding": embedding, "label": dice.maybe(0, 1, 2)}
