"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ß ñ".split()
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 60) -> str:
    return " ".join(generate_words(seed, count))


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Create a DataFrame from texts (IDs start at 0) or (doc_id, text, lang, source) tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    records = [
        dict(zip(_DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows_with_ids
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENT_SCHEMA))


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int32())])
    records = [{"doc_id": i, "label": value} for i, value in enumerate(values)]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by `doc_id`, nulls last."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"]))


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in collect_sorted_by_id(df)]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output or intermediate columns."""
    names = """version data score kept lines line number start count bucket component size paragraph
               findings words seeds item_id label n_words ids"""
    return docs.withColumns({name: lit("in the way") for name in names.split()})


REPEATED_TEXT = "\n".join(prose(f"line {i}", 30) for i in range(5))
EDGE_CASE_ROWS = [
    (0, None, None, None),
    (1, "", "en", None),
    (2, " \n\t\n\n", None, "web"),
    (3, f"{prose('long', 150_000)} {'x' * 5000}", "en", "web"),
    (4, REPEATED_TEXT, "en", "web"),
    (4, REPEATED_TEXT, "en", "web"),
    (5, prose("one text"), "en", "web"),
    (5, prose("another under the same id"), "en", "web"),
    (2**62, "\0😀\ufeff日本語", "", ""),
    (None, REPEATED_TEXT, "en", "web"),
]
