"""Token ids in files of independently compressed documents.

A file is a row of zstandard frames, one per document, so a reader decompresses only the
documents it is asked for. A frame with the document ids follows, then a seek table in the
public seekable format: a skippable frame with the compressed size, the plain size and a
checksum of every frame. Ids are little-endian unsigned 32-bit integers. Ordinary zstandard
tools can read the files as well.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.llm.stored import stored
from workforce_lake.llm.tokens import TokenizerFile, encoded_blocks

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
INDEX = np.dtype([("known", "u1"), ("doc_id", "<i8")])
READ_BYTES = 8 << 20


def checksum(plain: bytes) -> int:
    """Low 32 bits of the frame's XXH64, as the seekable format asks."""
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to an open binary stream; ``close`` adds the index and seek table."""

    def __init__(self, stream, level: int = 3) -> None:
        self.stream, self.frames, self.ids = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def _frame(self, plain: bytes) -> None:
        packed = self.compressor.compress(plain)
        self.stream.write(packed)
        self.frames.append((len(packed), len(plain), checksum(plain)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.ids.append((doc_id is not None, doc_id or 0))

    def close(self) -> None:
        self._frame(np.array(self.ids, INDEX).tobytes())
        table = np.array(self.frames, ENTRY).tobytes() + FOOTER.pack(len(self.frames), CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Random access to a file of a ``TokenFileWriter``; every frame read is checked."""

    def __init__(self, stream) -> None:
        self.stream = stream
        size = stream.size()
        frames, _, magic = FOOTER.unpack(self._read(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table = frames * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(size - FOOTER.size - table, table), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        index = np.frombuffer(self._plain(frames - 1, self._read(self.starts[-2], self.entries["packed"][-1])), INDEX)
        self.doc_ids = [int(i) if known else None for known, i in index]

    def _read(self, start: int, size: int) -> bytes:
        self.stream.seek(int(start))
        return self.stream.read(int(size))

    def _plain(self, frame: int, packed: bytes) -> bytes:
        plain = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.entries["plain"][frame]))
        if checksum(plain) != self.entries["checksum"][frame]:
            raise ValueError(f"frame {frame} does not match its checksum")
        return plain

    def document(self, nth: int) -> np.ndarray:
        """The ids of one document; nothing else is read."""
        return np.frombuffer(self._plain(nth, self._read(self.starts[nth], self.entries["packed"][nth])), "<u4")

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """All documents in file order, read in blocks of bounded size."""
        nth, count = 0, len(self.doc_ids)
        while nth < count:
            end = max(nth + 1, int(np.searchsorted(self.starts, self.starts[nth] + READ_BYTES, side="right")) - 1)
            end = min(end, count)
            block = self._read(self.starts[nth], self.starts[end] - self.starts[nth])
            for k in range(nth, end):
                a, b = self.starts[k] - self.starts[nth], self.starts[k + 1] - self.starts[nth]
                yield self.doc_ids[k], self._plain(k, block[a:b])
            nth = end


def write_token_files(docs: DataFrame, file: TokenizerFile, folder: str) -> DataFrame:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) under ``folder``, in ascending order
    of id, and return the list of files in that order: ``part``, ``path``, ``n_docs``,
    ``n_tokens``.

    ``folder`` is on storage that all executors share, given as a path or URI. A repeated task
    writes a file of its own, and the list names only files of tasks that finished, so lost
    executors leave nothing half-written in it. Null texts are empty; null ids come first;
    rows with equal ids are ordered by a hash of their text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
        first = next(batches, None)
        if first is None:
            return
        store.create_dir(root, recursive=True)
        tokens = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as stream:
            writer = TokenFileWriter(stream)
            for doc_ids, ids, starts in encoded_blocks(_again(first, batches), file):
                raw = ids.astype("<u4", copy=False).tobytes()
                for doc_id, a, b in zip(doc_ids.to_pylist(), starts[:-1], starts[1:]):
                    writer.add(doc_id, raw[4 * a:4 * b])
                tokens += len(ids)
            writer.close()
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [name],
                               "n_docs": pa.array([len(writer.ids)], pa.int64()), "n_tokens": pa.array([tokens], pa.int64())})

    order = ["doc_id", "tie"]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long"), "token-files")


def _again(first: pa.RecordBatch, rest: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of ``files`` with ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['path']}") as stream:
                    start, block, size = row["start"], [], 0
                    for doc_id, ids in TokenFileReader(stream).documents():
                        block.append((doc_id, start, len(ids) // 4, ids))
                        start += len(ids) // 4
                        size += len(ids)
                        if size > READ_BYTES:
                            yield _rows(block)
                            block, size = [], 0
                    if block:
                        yield _rows(block)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    parts = max(1, files.count())
    return (placed.repartitionByRange(parts, "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def _rows(block: list[tuple]) -> pa.RecordBatch:
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*block), kinds)], [n for n, _ in kinds])
