"""Token sequences of equal length in Arrow files that are read in place."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import written
from eventlens.llm.tokens import WordEncoder
from eventlens.session import scratch_dir, ship_code

#: Sequences per record batch; every batch of a file but its last has as many.
BATCH = 256


def file_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    """``mask`` and ``ends`` hold one bit per position, first position in the highest bit."""
    return pa.schema([
        ("input_ids", pa.list_(id_type, length)),
        ("mask", pa.list_(pa.uint8(), length // 8)),
        ("ends", pa.list_(pa.uint8(), length // 8)),
        ("doc_ids", pa.list_(pa.int64())),
    ])


class SequenceWriter:
    """Append documents to one file; full batches go out at once, the last sequence is padded with 0."""

    def __init__(self, sink, length: int, wide_ids: bool):
        if length % 8:
            raise ValueError("the sequence length must be a multiple of 8")
        self.length, self.type = length, np.dtype("<u4" if wide_ids else "<u2")
        self.schema = file_schema(length, pa.from_numpy_dtype(self.type))
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.ends: list[int] = []
        self.doc_ids: list[int | None] = []
        self.waiting = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.type))
        self.waiting += len(ids)
        self.total += len(ids)
        self.ends.append(self.waiting - 1)
        self.doc_ids.append(doc_id)
        if self.waiting >= BATCH * self.length:
            self._flush(self.waiting // (BATCH * self.length) * BATCH)

    def _flush(self, sequences: int) -> None:
        size = sequences * self.length
        ids = np.concatenate(self.parts) if self.parts else np.zeros(0, self.type)
        ids, rest = ids[:size], ids[size:]
        mask = np.zeros(size, np.uint8)
        mask[:len(ids)] = 1
        done = int(np.searchsorted(self.ends, size))
        ends = np.zeros(size, np.uint8)
        ends[self.ends[:done]] = 1
        padded = np.zeros(size, self.type)
        padded[:len(ids)] = ids
        per_sequence = np.searchsorted(self.ends[:done], np.arange(sequences + 1) * self.length).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(mask)), self.length // 8),
            pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(ends)), self.length // 8),
            pa.ListArray.from_arrays(pa.array(per_sequence), pa.array(self.doc_ids[:done], pa.int64())),
        ]
        batch = pa.record_batch(columns, schema=self.schema)
        for at in range(0, sequences, BATCH):
            self.file.write_batch(batch.slice(at, BATCH))
        self.parts, self.waiting = [rest], len(rest)
        self.ends, self.doc_ids = [end - size for end in self.ends[done:]], self.doc_ids[done:]

    def close(self) -> None:
        if self.waiting:
            self._flush(-(-self.waiting // self.length))
        self.file.close()


class SequenceFile:
    """Random access: ``file[i]`` is (ids, mask) of sequence i; ids are a view of the mapped file."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        last = self.file.num_record_batches - 1
        self.count = last * BATCH + self.file.get_batch(last).num_rows if last >= 0 else 0

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= i < self.count:
            raise IndexError(i)
        batch, row = self.file.get_batch(i // BATCH), i % BATCH
        ids, mask = (batch.column(c)[row].values.to_numpy(zero_copy_only=True) for c in ("input_ids", "mask"))
        return ids, np.unpackbits(mask)

    def documents(self) -> Iterator[tuple[int | None, int, int]]:
        """(doc_id, number of ids, crc32 of the ids as little-endian 32-bit integers), in file order."""
        count = crc = 0
        for number in range(self.file.num_record_batches):
            batch = self.file.get_batch(number)
            ids = batch.column("input_ids").flatten().to_numpy().astype("<u4")
            used = int(np.unpackbits(batch.column("mask").flatten().to_numpy()).sum())
            begin = 0
            ends = np.flatnonzero(np.unpackbits(batch.column("ends").flatten().to_numpy())) + 1
            for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist(), strict=True):
                yield doc_id, count + end - begin, zlib.crc32(ids[begin:end], crc)
                begin, count, crc = end, 0, 0
            count, crc = count + used - begin, zlib.crc32(ids[begin:used], crc)


def write_sequences(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048,
                    folder: str | None = None) -> DataFrame:
    """Write the documents' ids in ascending ``doc_id`` order; one row per file: path, number, tokens, documents.

    ``folder`` must be a place that every worker reaches; by default it is a new
    one under the cluster's shared checkpoint folder.  Each task streams its
    range of documents into one file.  A task that runs again writes a new
    file; only files of finished tasks are listed in the result.

    Null or empty text: only the end id.  Null ``doc_id``: kept, first.
    Repeated rows: written each.  Empty table: no files.
    """
    ship_code()
    folder = folder or scratch_dir(docs.sparkSession, "sequences")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder = WordEncoder(tokenizer_json)
        wide = encoder.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
        system, root = fs.FileSystem.from_uri(folder)
        writer, count = None, 0
        path = f"{root}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if writer is None:
                    system.create_dir(root, recursive=True)
                    sink = system.open_output_stream(path)
                    writer = SequenceWriter(sink, length, wide)
                writer.add(None if pd.isna(doc_id) else int(doc_id), np.append(np.frombuffer(encoder.encode(text), "<u4"), end_id))
                count += 1
        if writer is not None:
            writer.close()
            sink.close()
            yield pd.DataFrame({"path": [path], "number": [TaskContext.get().partitionId()], "tokens": [writer.total], "documents": [count]})

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return written(ordered.mapInPandas(write, "path string, number long, tokens long, documents long"), "sequence-list") \
        .withColumn("folder", F.lit(folder))


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""
    ship_code()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, folder, start in zip(batch["path"], batch["folder"], batch["first"]):
                system, _ = fs.FileSystem.from_uri(folder)
                with system.open_input_file(path) as source:
                    found = pd.DataFrame(SequenceFile(source).documents(), columns=["doc_id", "n_tokens", "ids_crc32"])
                found["doc_id"] = found["doc_id"].astype("Int64")
                found["start"] = start + found["n_tokens"].cumsum() - found["n_tokens"]
                yield found[["doc_id", "start", "n_tokens", "ids_crc32"]]

    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # One task per file: without a number Spark would merge partitions with so few rows.
    return placed.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
