"""Token-id files made of independent zstandard frames.

Each document's ids (little-endian unsigned 32-bit, with an end id) are compressed on
their own, so a reader unpacks only the documents asked for. A file holds, in order:

* the frames: one for each document, more for one of over FRAME_IDS ids;
* an index in a skippable frame: the number of documents, their doc_ids (with a null
  flag each) and their numbers of ids;
* a seek table in the public "zstd seekable" format: each frame's compressed and
  decompressed size and the low 32 bits of its XXH64 checksum, then a footer.

Any zstandard tool can unpack the file as a whole.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.hashing import chunks, text_bytes, word_hashes, word_places
from lakeshift.llm.tables import read_corpus, saved
from lakeshift.sources.filesystem import run_folder

FRAME_IDS = 1 << 24
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
KNOWN_WORDS = 1_000_000
WORDS_AT_ONCE = 100


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, so that a
    word's ids don't depend on its neighbours. Ids of up to KNOWN_WORDS words are kept."""

    _encoders: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        self.clear()

    @classmethod
    def of(cls, path: str) -> "WordEncoder":
        if path not in cls._encoders:
            cls._encoders[path] = cls(path)
        return cls._encoders[path]

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, hashes: list[int], words: list[str]) -> None:
        # Short texts of new words, quicker than one long text; an id's place tells its word.
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = range(0, len(words), WORDS_AT_ONCE)
        encoded = self.tokenizer.encode_batch([" ".join(words[k: k + WORDS_AT_ONCE]) for k in starts], add_special_tokens=False)
        places = np.array([a for e in encoded for a, _ in e.offsets], np.int64)
        places += np.repeat([ends[k - 1] if k else 0 for k in starts], [len(e) for e in encoded])
        counts = np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(words))
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(hashes))))
        self.ids = np.concatenate([self.ids, np.array([i for e in encoded for i in e.ids], np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin (one more entry ends the last)."""
        hashes, first = word_hashes(texts)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.clear()
        new = [i for i, h in enumerate(distinct.tolist()) if h not in self.known]
        if new:
            raw = text_bytes(texts)[0].tobytes()
            starts, stops = (x[example[new]].tolist() for x in word_places(texts))
            self.learn(distinct[new].tolist(), [raw[a:b].decode() for a, b in zip(starts, stops)])
        entry = np.array([self.known[h] for h in distinct.tolist()], np.int64)[which]
        begin, counts = self.ends[entry], self.ends[entry + 1] - self.ends[entry]
        upto = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(upto[-1]) + np.repeat(begin - upto[:-1], counts)
        return self.ids[at], upto[first]


class FrameFile:
    """Writes one file of frames; ``close`` adds the index and the seek table."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=1)
        self.frames, self.doc_ids, self.counts = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for k in range(0, len(ids), FRAME_IDS):
            raw = ids[k: k + FRAME_IDS].astype("<u4").tobytes()
            packed = self.compressor.compress(raw)
            self.stream.write(packed)
            self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids))

    def close(self) -> None:
        n = len(self.counts)
        index = (struct.pack("<Q", n) + bytes(d is None for d in self.doc_ids)
                 + np.array([d or 0 for d in self.doc_ids], "<i8").tobytes() + np.array(self.counts, "<u8").tobytes())
        table = np.array(self.frames, "<u4").tobytes() + struct.pack("<IBI", len(self.frames), 0x80, FOOTER_MAGIC)
        for magic, body in ((INDEX_MAGIC, index), (TABLE_MAGIC, table)):
            self.stream.write(struct.pack("<II", magic, len(body)) + body)


class FrameReader:
    """Reads documents by their number in the file, unpacking only their frames."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        frames, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != FOOTER_MAGIC or flags != 0x80:
            raise ValueError("not a file of frames with a seek table")
        table_at = size - 9 - 12 * frames
        self.table = np.frombuffer(self._read(table_at, 12 * frames), "<u4").reshape(-1, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        body = self._read(int(self.offsets[-1]) + 8, table_at - 16 - int(self.offsets[-1]))
        n = struct.unpack_from("<Q", body)[0]
        missing, values = np.frombuffer(body, np.uint8, n, 8), np.frombuffer(body, "<i8", n, 8 + n)
        self.doc_ids = [None if m else int(v) for m, v in zip(missing, values)]
        self.counts = np.frombuffer(body, "<u8", n, 8 + 9 * n).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(-(-self.counts // FRAME_IDS))])
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def document(self, number: int) -> bytes:
        out = []
        for k in range(self.first[number], self.first[number + 1]):
            packed, size, check = self.table[k].tolist()
            raw = self.decompressor.decompress(self._read(int(self.offsets[k]), packed), max_output_size=size)
            if len(raw) != size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != check:
                raise ValueError(f"frame {k} is damaged")
            out.append(raw)
        return b"".join(out)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids below ``folder`` in order of doc_id (null first).

    Returns the written files in order: ``part``, ``path``, ``n_docs``, ``n_ids`` and
    ``ids_before``. A null text counts as empty and gives the end id alone. Repeated rows
    are written as often as they occur. ``folder`` must be open to all executors, by any
    scheme PyArrow knows. A task that is run again writes a file of another name; only
    files in the result count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream, total = WordEncoder.of(tokenizer), None, 0
        for batch in batches:
            for part in chunks(batch, "text"):
                if stream is None:
                    system, root = pa.fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pa.fs.LocalFileSystem(), folder)
                    system.create_dir(root)
                    number = TaskContext.get().partitionId()
                    name = f"tokens-{number:06d}-{uuid.uuid4().hex[:8]}.zst"
                    stream = system.open_output_stream(f"{root}/{name}", compression=None)
                    file = FrameFile(stream)
                ids, first = encoder.encode(part.column("text"))
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), first.tolist(), first[1:].tolist()):
                    file.add(doc_id, np.append(ids[a:b], np.uint32(end_id)))
                    total += b - a + 1
        if stream is not None:
            file.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"part": number, "path": f"{folder}/{name}", "n_docs": len(file.counts), "n_ids": total}])

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = saved(rows.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in ``files``: ``doc_id``, ``start`` (ids before it) and ``ids`` (bytes)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = pa.fs.FileSystem.from_uri(row["path"]) if ":" in row["path"] else (pa.fs.LocalFileSystem(), row["path"])
                with system.open_input_file(path) as stream:
                    reader, start = FrameReader(stream), row["ids_before"]
                    for k in range(0, len(reader.counts), 256):
                        numbers = range(k, min(k + 256, len(reader.counts)))
                        starts = start + np.concatenate([[0], np.cumsum(reader.counts[k: numbers.stop])])
                        start = int(starts[-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([reader.doc_ids[i] for i in numbers], pa.int64()), pa.array(starts[:-1], pa.int64()),
                             pa.array([reader.document(i) for i in numbers], pa.binary())], ["doc_id", "start", "ids"])

    # As many tasks as there were files; without a number, small rows would share one task.
    tasks = max(1, files.count())
    return files.select("path", "ids_before").repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, ids binary")


def token_files_query(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token ids, read the files back, and describe every document.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_corpus(spark, folder, "documents"), run_folder(spark, "tokens"), tokenizer, end_id=2)
    return read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
