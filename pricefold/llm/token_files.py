"""Token-id files: one zstandard frame per document, a seek table, and reads of single documents.

A file is made of three parts:

1. one independent zstandard frame per document, holding its token ids as little-endian
   unsigned integers (two bytes each where the vocabulary allows it, else four);
2. a skippable frame with the documents' ids: the id width (one byte), then for each
   document a byte that is 1 if the id is null, then the ids as signed 64-bit integers;
3. a skippable frame with the seek table of the public zstandard seekable format:
   per frame the compressed size, the decompressed size and the low 32 bits of the XXH64
   of the decompressed bytes, then the number of frames, a flag byte and the magic number.

Any zstandard tool can decompress a whole file, as it passes over skippable frames.  A reader
of single documents fetches the two tables from the end of the file and then only the frames
it needs, and checks each against its checksum.

Documents are written in ascending ``doc_id`` order (null first; rows that share an id are
ordered by a hash of their text), so the files of a folder form one token stream.  Null text
counts as empty; an empty document still has its end token.  An empty table gives no file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.llm.arrays import byte_slices, texts_of
from pricefold.llm.tokenizer import TextEncoder

SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
MANIFEST = "manifest.parquet"

FILE_SCHEMA = "task int, part int, path string, n_docs long, n_tokens long, n_bytes long"
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Writes one file, frame by frame."""

    def __init__(self, path: str, width: int, level: int):
        system, inner = fs.FileSystem.from_uri(path)
        self.path, self.width, self.out = path, width, system.open_output_stream(inner, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.ids: list[int | None] = []
        self.entries: list[tuple[int, int, int]] = []
        self.n_tokens = self.n_bytes = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        data = tokens.astype(f"<u{self.width}").tobytes()
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.n_tokens += len(tokens)
        self.n_bytes += len(frame)

    def close(self) -> tuple[str, int, int, int]:
        null = np.array([i is None for i in self.ids], dtype="u1")
        ids = np.array([i or 0 for i in self.ids], dtype="<i8")
        names = bytes([self.width]) + null.tobytes() + ids.tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes() + FOOTER.pack(len(self.entries), 0x80, SEEKABLE_MAGIC)
        for magic, body in ((SKIPPABLE_MAGIC, names), (SEEK_TABLE_MAGIC, table)):
            self.out.write(struct.pack("<II", magic, len(body)) + body)
        self.out.close()
        return self.path, len(self.ids), self.n_tokens, self.n_bytes


class TokenFile:
    """Reads single documents of one file."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(inner)
        end = self.file.size()
        count, _, magic = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        end -= FOOTER.size + count * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(end, count * ENTRY.itemsize), dtype=ENTRY)
        names = self._read(end - 8 - 9 * count - 1, 9 * count + 1)
        self.width = names[0]
        self.null = np.frombuffer(names, "u1", count, 1).astype(bool)
        self.doc_ids = np.frombuffer(names, "<i8", count, 1 + count)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"].astype(np.int64))])
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, offset: int, size: int) -> bytes:
        return self.file.read_at(size, offset)

    def tokens(self, frames: Iterable[int]) -> Iterator[np.ndarray]:
        """Token ids of the documents with these numbers; only their frames are read."""
        for i in frames:
            packed, size, checksum = self.entries[i].tolist()
            data = self.decompressor.decompress(self._read(int(self.offsets[i]), packed), max_output_size=size)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {i} does not match its checksum")
            yield np.frombuffer(data, f"<u{self.width}").astype("<u4")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, level: int = 3, file_bytes: int = 256_000_000
) -> DataFrame:
    """Encode the ``text`` of ``docs``, write the ids below ``folder``, and return the manifest.

    A task writes files under names of its own, so an attempt that was lost or repeated leaves
    files that no manifest names.  The manifest is itself a table in ``folder``, written once all
    files are complete; it has one row per file, with the number of ids in all files before it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = TextEncoder(tokenizer), TaskContext.get().partitionId()
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        out, part, done = None, 0, []
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), texts_of(batch.column(1))
            for a, z in byte_slices(texts):
                tokens, bounds = encoder.encode(texts.slice(a, z - a))
                for i in range(a, z):
                    if out is None:
                        out = TokenFileWriter(f"{folder}/{task:05d}-{part:03d}-{uuid.uuid4().hex}.zst", width, level)
                    out.add(ids[i], np.append(tokens[bounds[i - a] : bounds[i - a + 1]], end_id))
                    if out.n_bytes >= file_bytes:
                        done.append((task, part, *out.close()))
                        out, part = None, part + 1
        if out is not None:
            done.append((task, part, *out.close()))
        names = ["task", "part", "path", "n_docs", "n_tokens", "n_bytes"]
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names)

    spark = docs.sparkSession
    tie = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long"), "text", tie.alias("tie"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(partitions, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    written = f"{folder}/{MANIFEST}"
    rows.select("doc_id", "text").mapInArrow(encode, FILE_SCHEMA).write.parquet(written)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``, with ``start``: the number of ids in the files before it."""
    order = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))


def read_token_files(manifest: DataFrame, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of the files that ``manifest`` names: id, place in the stream, length, CRC-32 of the ids.

    With ``doc_ids``, only the frames of those documents are decompressed.  The CRC-32 is that
    of the ids as little-endian unsigned 32-bit integers, whatever width the file has.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), dtype=np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                lengths = file.entries["size"].astype(np.int64) // file.width
                starts = start + np.cumsum(lengths) - lengths
                frames = np.arange(len(lengths))
                if wanted is not None:
                    frames = frames[np.isin(file.doc_ids, wanted) & ~file.null]
                checks = [zlib.crc32(tokens) for tokens in file.tokens(frames.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids[frames], pa.int64(), mask=file.null[frames]),
                        pa.array(starts[frames]),
                        pa.array(lengths[frames]),
                        pa.array(checks, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    partitions = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path", "start").repartition(partitions, "path").mapInArrow(read, TOKEN_SCHEMA)
