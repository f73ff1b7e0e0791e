"""Reading text columns of Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.session import limit_batches

# Text that is worked on at once, besides a single longer text.
SLICE_BYTES = 4 << 20
# Everything but 0-9, letters and non-ASCII characters separates words; A-Z become lower case.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def id_and_text(docs: DataFrame) -> DataFrame:
    """The id and the text of every row, NULL text as empty text; other columns are left out."""
    limit_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def map_texts(docs: DataFrame, function, ddl: str, carried: list[str] | None = None) -> DataFrame:
    """Run ``function`` over Arrow batches of ``text`` (never NULL) and ``doc``.

    ``doc`` is a struct of the ``carried`` columns, doc_id alone by default, and comes
    first in the result, before the columns that ``ddl`` names. Kept inside a struct, no
    column of the documents can clash with a new one.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in carried or ["doc_id"]]).alias("doc"))
    return rows.mapInArrow(function, StructType([rows.schema["doc"], *StructType.fromDDL(ddl)]))


def type_of(df: DataFrame, column: str) -> str:
    """The DDL name of a column's type."""
    return df.select(column).schema[0].dataType.simpleString()


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds one row or at most ``max_bytes`` of text."""
    for batch in batches:
        _, ends = utf8(batch.column(column))
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 places where texts begin and end."""
    _, ends, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(ends, dtype=wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def words_of(text: str) -> list[bytes]:
    """The words of a text as UTF-8, A-Z in lower case."""
    return text.encode().translate(_WORDS).split()
