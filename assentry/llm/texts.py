"""Utilities for processing whole texts in Spark tasks as code point arrays, in ~1 MB batches."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assentry.llm.arrays import offsets, find_runs
from assentry.sources.location import Location
from assentry.workspace import add_package_to_worker_path

SPACE, SYMBOL, DIGIT, LETTER = range(4)
ROW_BITS = 12
_BATCH_BYTES = 1 << 20
_SMALL_INPUT_BYTES = 256 << 20
_CODE_POINT_LIMIT = 0x34000


class TextBatch:
    """Lowercased, concatenated texts, with a newline before each text and after the last.

    ``points`` holds the code points and ``kinds`` their character classes. Combining marks are
    classified as letters. Null text is treated as empty.
    """

    def __init__(self, column: pa.Array):
        encoded = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = [text.decode(errors="replace") for text in encoded]
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        case_folded = _build_case_folding_table().take(code_points, mode="clip")
        self.points = case_folded >> 8
        self.kinds = case_folded.astype(np.uint8)
        self.bounds = offsets([len(text) + 1 for text in texts])

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. ``positions`` must be ascending."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def delete(self, positions: np.ndarray) -> None:
        """Delete the characters at ``positions``, which must be ascending."""
        self.bounds = self.bounds - np.searchsorted(positions, self.bounds)
        self.points = np.delete(self.points, positions)
        self.kinds = np.delete(self.kinds, positions)


def spans(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of the same nonzero character class."""
    starts, lengths = find_runs(classes)
    nonzero_runs = np.flatnonzero(classes[starts])
    return starts[nonzero_runs], starts[nonzero_runs] + lengths[nonzero_runs]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column names to lists or arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to small batches with a ``text`` column."""
    return map_batches(
        repartition_small_input(df),
        lambda batches: map(func, split_batches(batches)),
        schema,
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``2**ROW_BITS`` rows whose texts start within 1 MB of each other."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        start_offsets = offsets(np.maximum(sizes, _BATCH_BYTES >> ROW_BITS))[:-1]
        for start, length in zip(*find_runs(start_offsets // _BATCH_BYTES)):
            yield batch.slice(start, length)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input if it has too few files to use at least half of the cores."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < 2 * len(files) < num_cores:
        return df
    cumulative_sizes = accumulate(
        Location(spark, unquote(file)).size() for file in files
    )
    return (
        df
        if any(size > _SMALL_INPUT_BYTES for size in cumulative_sizes)
        else df.repartition(num_cores)
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table of lowercase code points, with the character class in the low byte."""

    def encode_entry(character: str) -> int:
        category = unicodedata.category(character)[0]
        char_class = (
            SPACE if character.isspace() else class_by_category.get(category, SYMBOL)
        )
        return ord(character.lower()[0]) << 8 | char_class

    class_by_category = {"L": LETTER, "M": LETTER, "N": DIGIT}
    return np.fromiter(map(encode_entry, map(chr, range(_CODE_POINT_LIMIT))), np.uint32)
