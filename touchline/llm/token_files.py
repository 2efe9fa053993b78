"""Token ids in compressed files from which single documents can be read.

A file holds the ids of its documents end to end, as little-endian unsigned
32-bit numbers, in independent Zstandard frames of fixed size, each with a
checksum of its content. Two skippable frames follow, which ordinary Zstandard
readers pass over: the documents with their numbers of ids, and the seek table
of the public seekable format (compressed size, size and checksum of each
frame). A reader takes the end of the file first and then decompresses only the
frames that hold the documents asked for.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.wordpieces import BYTE_VOCABULARY, byte_encoder, vocabulary_path

# Bytes of ids in a frame: what a reader decompresses at least for one document.
FRAME = 1 << 18
END_OF_DOCUMENT = 0

# Numbers of the seekable format: frames that readers skip, and the last bytes of a file.
DOCUMENTS_FRAME, SEEK_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _location(path: str) -> tuple[pafs.FileSystem, str]:
    # Spark writes file:/x where Arrow wants file:///x.
    return pafs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


class TokenFileWriter:
    """Writes documents one after another; memory stays at one frame and one document."""

    def __init__(self, out, frame: int = FRAME):
        self.out, self.frame = out, frame
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.waiting, self.frames, self.ids, self.sizes = bytearray(), [], [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document's ids, given as bytes."""
        self.ids.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.waiting += ids
        whole = len(self.waiting) // self.frame * self.frame
        for start in range(0, whole, self.frame):
            self._write(bytes(self.waiting[start : start + self.frame]))
        del self.waiting[:whole]

    def _write(self, content: bytes) -> None:
        packed = self.packer.compress(content)
        self.out.write(packed)
        self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        """Write what is left, the list of documents and the seek table."""
        if self.waiting:
            self._write(bytes(self.waiting))
        table, sink = pa.table({"doc_id": pa.array(self.ids, pa.int64()), "size": pa.array(self.sizes, pa.int64())}), io.BytesIO()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        documents = self.packer.compress(sink.getvalue())
        self.out.write(struct.pack("<II", DOCUMENTS_FRAME, len(documents)) + documents)
        self.frames.append((len(documents) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        entries = np.array(self.frames, _ENTRY).tobytes()
        footer = _FOOTER.pack(len(self.frames), _CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_FRAME, len(entries) + len(footer)) + entries + footer)
        self.out.close()


class TokenFileReader:
    """Reads documents of one file by their place in it."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        frames, _, magic = _FOOTER.unpack(self._at(end - _FOOTER.size, _FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("not a file with a seek table")
        table = frames * _ENTRY.itemsize
        entries = np.frombuffer(self._at(end - _FOOTER.size - table, table), _ENTRY)
        places = np.append(0, np.cumsum(entries["packed"], dtype=np.int64))
        listed = self._at(int(places[-2]) + 8, int(entries["packed"][-1]) - 8)
        documents = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(listed)).read_all()
        self.doc_ids = documents.column("doc_id").to_pylist()
        self.begins = np.append(0, np.cumsum(documents.column("size").to_numpy(), dtype=np.int64))
        self.entries, self.places = entries[:-1], places
        self.contents = np.append(0, np.cumsum(self.entries["size"], dtype=np.int64))
        self.held: tuple[int, bytes] = (-1, b"")

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _frame(self, number: int) -> bytes:
        """A frame's content, with its checksum verified; the last one read is kept."""
        if self.held[0] != number:
            packed = self._at(int(self.places[number]), int(self.entries["packed"][number]))
            content = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["checksum"][number]:
                raise ValueError(f"frame {number} is damaged")
            self.held = number, content
        return self.held[1]

    def parts(self, document: int) -> Iterator[bytes]:
        """The ids of the document at a place in the file, frame by frame."""
        start, end = 4 * int(self.begins[document]), 4 * int(self.begins[document + 1])
        number = int(np.searchsorted(self.contents, start, "right")) - 1
        while start < end:
            here = int(self.contents[number])
            content = self._frame(number)
            yield content[start - here : end - here]
            start, number = here + len(content), number + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of ``doc_id``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are sorted
    into ranges of ids, one file each, so no task holds more than its range.
    Each document ends with the end-of-document id; a null or empty text has
    that id only. Rows without an id come first, rows with the same id stand
    side by side in the order of their texts. An empty table gives no documents.

    Returns the stored list of files: ``part``, ``path``, ``documents``,
    ``tokens`` and ``start``, the number of ids in all files before. A task
    that is repeated writes a new file, and only listed files count.
    """
    path, spark = vocabulary_path(tokenizer_dir, BYTE_VOCABULARY), docs.sparkSession
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_encoder(path), TaskContext.get().partitionId()
        files, base = _location(folder)
        files.create_dir(f"{base}/tokens", recursive=True)
        name, writer = f"tokens/{part:06d}-{uuid.uuid4().hex}.zst", None
        for batch in batches:
            if batch.num_rows:
                writer = writer or TokenFileWriter(files.open_output_stream(f"{base}/{name}", compression=None))
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                    writer.add(doc_id, ids.tobytes() + end)
        if writer:
            writer.close()
            row = {"part": [part], "path": [f"{folder}/{name}"], "documents": [len(writer.ids)], "tokens": [sum(writer.sizes)]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part int, path string, documents long, tokens long").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    # One row a file, so a window over all of them is small.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def _deal_out(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()))


def token_file_index(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = _location(path)
                with system.open_input_file(name) as source:
                    reader, sums = TokenFileReader(source), []
                    for document in range(len(reader.doc_ids)):
                        checksum = 0
                        for part in reader.parts(document):
                            checksum = zlib.crc32(part, checksum)
                        sums.append(checksum)
                columns = [reader.doc_ids, reader.begins[:-1] + start, np.diff(reader.begins), sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _deal_out(files.select("path", "start")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(doc_id, ids)`` of the documents whose ids are in ``wanted``, decompressing only their frames.

    ``ids`` are little-endian unsigned 32-bit numbers. Repeated rows of a
    document are all returned; ids that no file holds give no rows.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _location(path)
                with system.open_input_file(name) as source:
                    ids = TokenFileReader(source).doc_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([path] * len(ids)), pa.array(range(len(ids)), pa.int64())], ["doc_id", "path", "place"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, reader = None, None
        for batch in batches:
            for doc_id, path, place in zip(*(c.to_pylist() for c in batch.columns)):
                if path != opened:
                    system, name = _location(path)
                    opened, reader = path, TokenFileReader(system.open_input_file(name))
                yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), pa.array([b"".join(reader.parts(place))], pa.binary())], ["doc_id", "ids"])

    listed = _deal_out(files.select("path")).mapInArrow(places, "doc_id long, path string, place long")
    chosen = listed.join(wanted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return chosen.repartition("path").sortWithinPartitions("path", "place").mapInArrow(read, "doc_id long, ids binary")
