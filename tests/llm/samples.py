"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  padded   and\tTABBED\r\nlines \n\n",
    "no\u00a0break\u2003spaces\x85and\x1cseparators\u2028here",
    "Cafe\u0301 CAFÉ ΟΔΟΣ İstanbul ß ǅ \u0301alone",
    "漢字だけの文章です。😀👩‍👩‍👧 \x00 \ufffd",
    "it's they'LL 1234.5 ... '''s",
    "12 + 34 = 46",
]

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "document digest best salt row rank lane ticket range place count words lines failures kept "
    "fingerprint id weight position n_words _salt a.b c`d"
).split()


def prose(seed: int, length: int = 80, line_words: int = 20) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulnrstdm", k=rng.randint(2, 8))) for _ in range(length)
    ]
    lines = (
        " ".join(words[i : i + line_words]) + "." for i in range(0, length, line_words)
    )
    return "\n".join(lines)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
