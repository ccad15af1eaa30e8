"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ten ra sho vu ze pa ö ñi qué".split()

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "rest",
    "row",
    "node",
    "runs",
    "count",
    "start",
    "a.b",
    "c0",
    "KEY",
)


def words(seed: int, count: int) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, word_count: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, word_count))


def edge_case_documents() -> list[Document]:
    """Return nulls, blanks, duplicate rows and IDs, and non-Latin, periodic and very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (None, None),
        (None, random_text(901, 90)),
        (None, random_text(902, 90)),
        (9004, random_text(902, 90)),
        (9005, random_text(903, 90)),
        (9005, random_text(903, 90)),
        (9006, random_text(904, 90)),
        (9006, random_text(905, 90)),
        (-7, "漢字とかな 🙂🙂 é x\x00y  İß\x1c\x85 it's " * 30),
        (9007, "a" * 1500),
        (9008, "na " * 700),
        (2**62, random_text(906, 40_000)),
    ]


def create_corpus(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a corpus DataFrame in up to two partitions, with columns to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    df = spark.createDataFrame(table).coalesce(2)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result: DataFrame) -> list[Row]:
    """Assert that corpus columns come first and extra columns are unchanged; return the rows."""
    assert result.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    rows = result.collect()
    assert {row[2 : 2 + len(CONFLICTING_COLUMNS)] for row in rows} == {
        CONFLICTING_COLUMNS
    }
    return rows


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders document IDs ascending with nulls last."""
    return float("inf") if doc_id is None else doc_id


def overlapping_documents() -> list[Document]:
    """Return exact duplicates, near-duplicates and distinct documents that share a passage."""
    passage = random_text(1, 30)
    original = words(2, 60)
    documents = [
        (n, f"{random_text(100 + n, 15)} {passage}\n{random_text(200 + n // 2, 15)}")
        for n in range(40)
    ]
    documents += [(100 + n, " ".join(original)) for n in range(20)]
    documents += [
        (200 + n, "\t ".join([*original[:n], "x", *original[n:]])) for n in range(60)
    ]
    return [
        *documents,
        (300, random_text(3, 20)),
        (301, random_text(4, 20)),
        (302, random_text(3, 5) + random_text(4, 5)),
    ]
