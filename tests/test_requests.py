"""Tests for inference request decoding against Python's JSON parser, using synthetic payloads."""

import json
import math
import random
from datetime import datetime

from shoplake.ml.requests import decode_requests
from shoplake.sources.schemas import DATASETS, to_ddl
from tests.support import assert_same_rows

ROW = "[30, 2, 1.5e2, 75.0, -1, 0, 0, 0.25]"
INVALID_NUMBER_LITERALS = (
    "null",
    '"30"',
    '"NaN"',
    "NaN",
    "Infinity",
    "1e999",
    "true",
    "[30]",
    "{}",
    "030",
)


def payload(
    data: str = f"[{ROW}]", shape: str = "[1, 8]", datatype: str = '"FP64"'
) -> str:
    tensor = (
        f'{{"name": "x", "data": {data}, "shape": {shape}, "datatype": {datatype}}}'
    )
    return f'{{"inputs": [{tensor}]}}'


DEFAULT_PAYLOAD = payload()
VALID_PAYLOADS = [
    DEFAULT_PAYLOAD,
    f" \n{DEFAULT_PAYLOAD}\t",
    payload(f"[{ROW}, {ROW.replace('30', '3.1E+01')}]", "[2,8]"),
    payload(f"[{ROW.replace('30', '1' * 30)}]"),
    '{"id": [{"inputs": 1}], "end_mark": "mine", "Inputs": 3, "note": "é %s \\" ]", '
    + DEFAULT_PAYLOAD[1:],
    DEFAULT_PAYLOAD[:-1] + ', "end_mark": {"inputs": []}}',
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "8",
    "plain text",
    "{}",
    '{"inputs": []}',
    '{"inputs": [null]}',
    '{"inputs": 5}',
    DEFAULT_PAYLOAD[:-1],
    DEFAULT_PAYLOAD + "x",
    DEFAULT_PAYLOAD + "]",
    DEFAULT_PAYLOAD + DEFAULT_PAYLOAD,
    f"{DEFAULT_PAYLOAD},{DEFAULT_PAYLOAD}",
    DEFAULT_PAYLOAD + ',{"end_mark": 0}]',
    f"[{DEFAULT_PAYLOAD}]",
    json.dumps(DEFAULT_PAYLOAD),
    DEFAULT_PAYLOAD.replace('"', "'"),
    DEFAULT_PAYLOAD.replace("inputs", "INPUTS"),
    DEFAULT_PAYLOAD.replace("[{", "{").replace("}]", "}"),
    DEFAULT_PAYLOAD.replace("[{", "[7, {"),
    DEFAULT_PAYLOAD.replace("}]", "}, 7]"),
    DEFAULT_PAYLOAD.replace("}]", "}, {}]"),
    payload(datatype='"fp64"'),
    payload(datatype='["FP64"]'),
    payload("[]", "[0, 8]"),
    payload(ROW),
    payload(f"[[{ROW}]]"),
    payload(f"[{ROW}, null]", "[2, 8]"),
    payload(f"[{ROW.replace('30, ', '')}]"),
    *(
        payload(shape=shape)
        for shape in ("[2, 8]", "[8]", "[1, 8, 1]", '["1", 8]', "null", "8")
    ),
    *(payload(f"[{ROW.replace('30', value)}]") for value in INVALID_NUMBER_LITERALS),
]


def feature_lists(text: str | None) -> list[list[float]] | None:
    """Return the payload's feature vectors, or None if the payload is invalid."""

    def is_finite_number(value) -> bool:
        return type(value) in (int, float) and math.isfinite(value)

    try:
        (tensor,) = json.loads(text, parse_constant=int)["inputs"]
        data = tensor["data"]
        rows_valid = all(
            len(row) == 8 and all(map(is_finite_number, row)) for row in data
        )
        if (
            data
            and rows_valid
            and tensor["datatype"] == "FP64"
            and tensor["shape"] == [len(data), 8]
        ):
            return [list(map(float, row)) for row in data]
    except (TypeError, ValueError, KeyError):
        pass
    return None


def assert_decoded_like_python(spark, payloads: list) -> None:
    rows = [
        (request_id, datetime(2024, 2, 1), text)
        for request_id, text in enumerate(payloads)
    ]
    decoded = decode_requests(
        spark.createDataFrame(rows * 2, to_ddl(DATASETS["inference_requests"]))
    )
    expected = []
    for request_id, text in enumerate(payloads):
        instances = feature_lists(text)
        expected += [
            (request_id, index, True, row, False)
            for index, row in enumerate(instances or [])
        ]
        expected += [] if instances else [(request_id, -1, False, None, True)]
    select_exprs = (
        "request_id",
        "instance_index",
        "is_valid",
        "features",
        "error IS NOT NULL",
    )
    assert_same_rows(decoded.selectExpr(*select_exprs).collect(), expected)


def test_decodes_valid_payloads_and_flags_invalid_ones(spark):
    assert all(map(feature_lists, VALID_PAYLOADS))
    assert not any(map(feature_lists, INVALID_PAYLOADS))
    assert_decoded_like_python(spark, VALID_PAYLOADS + INVALID_PAYLOADS)


def test_decoding_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(4)

    def mutate(text: str) -> str:
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice(["", *'[]{}",:-.e0 5'])
            + text[index + rng.randrange(3) :]
        )

    assert_decoded_like_python(
        spark, [mutate(rng.choice(VALID_PAYLOADS)) for _ in range(4000)]
    )
