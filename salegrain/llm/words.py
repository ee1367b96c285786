"""Words, word hashes and text functions shared by the corpus operators.

Texts travel as UTF-8 bytes: ASCII is all that separates words, so splitting
and lower-casing need no decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
# Lower case, with every ASCII character but letters and digits as a blank.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, unchanged."""
    return text.split() if text else []


def lowered_words(text: bytes | None) -> list[bytes]:
    """The same runs with A-Z in lower case."""
    return text.translate(LOWER).split() if text else []


def folded_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(FOLD).split() if text else []


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A second, unrelated order of 64-bit hashes."""
    x = values + np.uint64(seed)
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash a word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """One 64-bit hash for each ``size`` consecutive words; none if there are fewer."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, seed, np.uint64)
    for j in range(size):
        out = out * _STEP + hashes[j:j + count]
    return mixed(out)


def values_of(column: pa.Array, step: int = 256) -> Iterator:
    """The values of an Arrow column, converted a few at a time; lists of integers as NumPy arrays."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        yield from (v.values.to_numpy(zero_copy_only=False) if v.is_valid else None for v in column)
        return
    for start in range(0, len(column), step):
        yield from column.slice(start, step).to_pylist()


def text_function(function: Callable, returns: DataType | str) -> Callable[..., Column]:
    """A column function that applies ``function`` to each text, given as bytes or None.

    Further columns become further arguments. Only these columns travel to
    Python, in Arrow batches; the rest of each row stays where it is.
    """
    kind = StructType.fromDDL(f"value {returns}")[0].dataType if isinstance(returns, str) else returns
    arrow = to_arrow_type(kind)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(map(function, values_of(texts)), arrow, size=len(texts))

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array(map(function, *map(values_of, columns)), arrow, size=len(columns[0]))

    def call(text: Column | str, *more: Column | str) -> Column:
        text = (F.col(text) if isinstance(text, str) else text).cast("binary")
        return F.arrow_udf(several if more else one, kind)(text, *more)

    return call


def apart(documents: DataFrame) -> DataFrame:
    """The documents with all columns but ``text`` renamed, so that none clashes with an operator's own."""
    return documents.select(*[F.col(f"`{c}`").alias(c if c == "text" else f"given {c}") for c in documents.columns])


def rejoined(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows made from ``apart(documents)`` with the documents' own column names again, and no others."""
    return rows.select(*["text" if c == "text" else F.col(f"`given {c}`").alias(c) for c in columns])


def flat_map(rows: DataFrame, function: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str,
             batch_rows: int = 4096) -> DataFrame:
    """Turn each partition's rows, given as tuples, into other rows."""
    kind = StructType.fromDDL(schema)
    arrow = to_arrow_schema(kind)

    def pack(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = (row for b in batches for row in zip(*map(values_of, b.columns)))
        out = []
        for row in function(taken):
            out.append(row)
            if len(out) == batch_rows:
                yield pack(out)
                out = []
        if out:
            yield pack(out)

    return rows.mapInArrow(run, kind)
