"""Token ids in Arrow files with equal-length sequences for random access.

A file holds record batches with two fixed-size-list columns: ``ids`` (unsigned 16-bit) and
``mask`` (false where the last sequence is padded). Mapped into memory, sequence ``i`` is a
slice without any copy. An index file beside it says where each document begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import written
from tidewater.llm.token_ids import encoder, tokenizer_file
from tidewater.session import work_path
from tidewater.sources.tables import load

SEQUENCE = 2_048
BATCH_SEQUENCES = 256
END_ID = 2

Batches = Iterator[pa.RecordBatch]


class TokenFileWriter:
    """Writes documents' ids one after the other; the file appears under its name only when it is complete."""

    def __init__(self, folder: str, name: str, attempt: str, sequence: int = SEQUENCE) -> None:
        self._fs, root = fs.FileSystem.from_uri(folder)
        self._fs.create_dir(root, recursive=True)
        self._path, self._suffix, self._sequence = f"{root}/{name}", f".{attempt}.part", sequence
        self._schema = pa.schema({"ids": pa.list_(pa.uint16(), sequence), "mask": pa.list_(pa.bool_(), sequence)})
        self._sink = self._fs.open_output_stream(f"{self._path}.arrow{self._suffix}")
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._waiting: list[bytes] = []
        self._waiting_ids = self.ids = 0
        self._documents: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        count = len(ids) // 2
        self._documents.append((doc_id, self.ids, count))
        self._waiting.append(ids)
        self._waiting_ids += count
        self.ids += count
        if self._waiting_ids >= self._sequence * BATCH_SEQUENCES:
            self._flush(self._sequence * BATCH_SEQUENCES)

    def _flush(self, multiple: int) -> None:
        """Write the waiting ids, as far as they fill ``multiple``, in batches of ``BATCH_SEQUENCES``."""
        ids = np.frombuffer(b"".join(self._waiting), dtype="<u2")
        whole, step = len(ids) // multiple * multiple, self._sequence * BATCH_SEQUENCES
        for start in range(0, whole, step):
            batch = ids[start:min(start + step, whole)]
            self._write(batch, np.arange(start, start + len(batch)) < self._waiting_ids)
        self._waiting, self._waiting_ids = [ids[whole:].tobytes()], len(ids) - whole

    def _write(self, ids: np.ndarray, mask: np.ndarray) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._sequence) for x in (ids, mask)]
        self._writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self._schema))

    def close(self) -> None:
        self._waiting.append(bytes(2 * (-self._waiting_ids % self._sequence)))
        self._flush(self._sequence)
        self._writer.close()
        self._sink.close()
        index = pa.table(dict(zip(("doc_id", "start", "ids"), map(list, zip(*self._documents)))),
                         schema=pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.int64()}))
        with self._fs.open_output_stream(f"{self._path}.index{self._suffix}") as sink, pa.ipc.new_file(sink, index.schema) as out:
            out.write_table(index)
        for kind in ("index", "arrow"):
            self._fs.move(f"{self._path}.{kind}{self._suffix}", f"{self._path}.{kind}")


class TokenFile:
    """Random access to the sequences and documents of one token file."""

    def __init__(self, folder: str, name: str) -> None:
        store, root = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        opened = (pa.memory_map if local else store.open_input_file)
        self._reader = pa.ipc.open_file(opened(f"{root}/{name}.arrow"))
        self.documents = pa.ipc.open_file(opened(f"{root}/{name}.index")).read_all()
        self.length = self._reader.schema.field("ids").type.list_size
        self._at, self._ids = -1, np.empty(0, dtype="<u2")

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch = self._reader.get_batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return (batch.column("ids")[row].values.to_numpy(),
                batch.column("mask")[row].values.to_numpy(zero_copy_only=False))

    def runs(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in slices of the mapped batches."""
        size = self.length * BATCH_SEQUENCES
        while count > 0:
            number, first = divmod(start, size)
            if number != self._at:
                self._at, self._ids = number, self._reader.get_batch(number).column("ids").flatten().to_numpy()
            part = self._ids[first:first + count]
            yield part
            start, count = start + len(part), count - len(part)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order, one file for each range of ids.

    Each document ends with id ``END_ID``; null texts are empty. Null ids come first and rows
    that share an id lie side by side. Returns the written files: ``part``, ``name``, ``ids``.
    """
    def run(batches: Batches) -> Batches:
        encode, task, writer = encoder(tokenizer).encode, TaskContext.get(), None
        end = np.array([END_ID], dtype="<u2").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    name = f"tokens-{task.partitionId():06d}"
                    writer = TokenFileWriter(folder, name, str(task.taskAttemptId()))
                writer.add(doc_id, encode(text.as_py() or "") + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "ids": writer.ids}])

    order = ["doc_id", F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.mapInArrow(run, "part long, name string, ids long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the files back: each document's place among all ids, its number of ids and their checksum.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as unsigned 32-bit integers).
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["name"])
                starts, counts = (file.documents[c].to_numpy() for c in ("start", "ids"))
                sums = np.zeros(len(starts), dtype=np.int64)
                for k, (start, count) in enumerate(zip(starts.tolist(), counts.tolist())):
                    for ids in file.runs(start, count):
                        sums[k] = zlib.crc32(ids.astype("<u4").tobytes(), int(sums[k]))
                yield pa.RecordBatch.from_arrays(
                    [file.documents["doc_id"].combine_chunks(), pa.array(starts + row["before"]), pa.array(counts), pa.array(sums)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    return (placed.repartition(max(files.count(), 1), "part")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole document table as token files in the shared folder and read them back."""
    folder = work_path(spark, "tokens")
    files = write_token_files(
        load(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_files(files, folder)
