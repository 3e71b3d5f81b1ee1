"""Training data as flat binary files: unsigned token ids, 64-bit document offsets and document ids.

Each task of the write makes three files that share a name: ``.tokens`` holds its
documents' ids end to end, ``.offsets`` the number of ids before each of its documents,
``.docs`` their 64-bit document ids. All are little-endian without a header, so they can be
memory-mapped. The index names the files in order; a file's first token has as its number
the sum of the tokens of the files before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlerate.llm.word_encoder import word_encoder
from axlerate.sinks.files import stage_table

#: Stands in the files for a missing doc_id.
NO_ID = -(1 << 63)
INDEX = "part long, name string, n_docs long, n_tokens long"


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; Spark writes local ones as file:/path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, width: int = 2, spaces: bool = True) -> DataFrame:
    """Writes every text's ids, with ``end_id`` after them, in ascending doc_id order; returns the index.

    ``width`` is the bytes of an id, 2 or 4; an id that needs more raises an error. A NULL or
    empty text is its end id alone. Repeated doc_ids follow each other, ordered by text; rows
    without a doc_id come first, under the number NO_ID, and are read back without one. ``folder`` is shared by all
    machines. A task that runs again writes files under a new name, and only the files of
    attempts that succeeded are in the index.
    """
    kind, end = np.dtype(f"<u{width}"), int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path, spaces).encode
        task = TaskContext.get()
        name = f"{task.partitionId():08d}-{task.taskAttemptId()}"
        system, path = _folder(folder)
        system.create_dir(path, recursive=True)
        n_docs = n_tokens = 0
        with (
            system.open_output_stream(f"{path}/{name}.tokens") as tokens,
            system.open_output_stream(f"{path}/{name}.offsets") as offsets,
            system.open_output_stream(f"{path}/{name}.docs") as ids,
        ):
            for batch in batches:
                lengths = np.zeros(batch.num_rows + 1, np.int64)
                for k, text in enumerate(batch.column(1)):
                    wide = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                    if width < 4 and wide.max() >= 1 << 8 * width:
                        raise ValueError(f"token id {wide.max()} needs more than {width} bytes")
                    tokens.write(wide.astype(kind).tobytes())
                    lengths[k + 1] = len(wide)
                starts = n_tokens + lengths.cumsum()
                offsets.write(starts[:-1].astype("<i8").tobytes())
                ids.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + batch.num_rows, int(starts[-1])
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "n_docs": n_docs, "n_tokens": n_tokens}])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    return stage_table(ordered.mapInArrow(write, INDEX), "token-index")


def read_token_files(spark: SparkSession, folder: str, index: DataFrame, width: int = 2) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it in all files), n_tokens, ids (four bytes each)."""
    kind = np.dtype(f"<u{width}")
    files = sorted(tuple(r) for r in index.select("part", "name", "n_docs", "n_tokens").collect())  # one row a file
    bases = np.cumsum([0, *(f[3] for f in files)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _folder(folder)
        mapped = pa.memory_map if isinstance(system, fs.LocalFileSystem) else system.open_input_file
        for batch in batches:
            for k in batch.column(0).to_pylist():
                _, name, n_docs, n_tokens = files[k]
                with mapped(f"{path}/{name}.offsets") as f, mapped(f"{path}/{name}.docs") as g:
                    starts = np.append(np.frombuffer(f.read(), "<i8"), n_tokens)
                    doc_ids = np.frombuffer(g.read(), "<i8")
                with mapped(f"{path}/{name}.tokens") as f:
                    first = 0
                    while first < n_docs:  # some 4 million tokens at a time, one document at least
                        last = max(first + 1, int(np.searchsorted(starts, starts[first] + 4_000_000, side="right")) - 1)
                        f.seek(int(starts[first]) * width)
                        tokens = np.frombuffer(f.read(int(starts[last] - starts[first]) * width), kind).astype("<u4").tobytes()
                        cuts = (starts[first : last + 1] - starts[first]) * 4
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids[first:last], mask=doc_ids[first:last] == NO_ID),
                                pa.array(starts[first:last] + bases[k]),
                                pa.array(np.diff(starts[first : last + 1])),
                                pa.array([tokens[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )
                        first = last

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
