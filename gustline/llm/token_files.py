"""Token ids as Arrow files of equal-length sequences, for random access in training.

Documents are tokenized in ascending doc_id order and packed end to end. A file
holds record batches with three columns:

- ``ids``: fixed-size lists of unsigned token ids, of 16 bits where the whole vocabulary fits and of 32 bits otherwise,
- ``mask``: fixed-size lists of bytes, 1 for a token and 0 for the padding that fills a file's last sequence,
- ``ends``: the documents that end in the sequence, with the position after their last token.

``open_sequences`` maps a file into memory, and ``sequence`` returns views of one
row without copying. Each Spark task writes one file per range of documents, and a
repeated attempt writes a file of its own, so a lost executor leaves no half-written result.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm.lineage import saved
from gustline.llm.wordhash import text_slices
from gustline.session import new_workspace
from gustline.sources.tables import table_path

SEQUENCE_TOKENS = 2048
#: Every batch of a file has as many sequences, except the last.
BATCH_SEQUENCES = 256
#: Encoded words that a Python worker remembers, and the longest one it keeps.
REMEMBERED_WORDS = 500_000
REMEMBERED_BYTES = 40
#: Unseen words that one call of the tokenizer encodes.
CALL_WORDS = 256

#: Tasks that read token files back; each takes a file or more.
MOST_READERS = 10_000

_LETTER_AND_MARK = re.compile(r"[A-Za-z][.,;:!?]")
_LAST_MARKS = re.compile(rb"(?<=[A-Za-z])([.,;:!?]+)(?=[\x09-\x0D ]|\Z)")

_FILES = "part int, file string, n_documents long, n_tokens long"


def sequence_schema(length: int, id_type: np.dtype) -> pa.Schema:
    """Columns of a token file."""
    return pa.schema({"ids": pa.list_(pa.from_numpy_dtype(id_type), length), "mask": pa.list_(pa.uint8(), length),
                      "ends": pa.list_(pa.struct({"doc_id": pa.int64(), "end": pa.int32()}))})


class WordTokenizer:
    """The tokenizers library behind a memory of whole words.

    For tokenizers that drop white space and never join text across it, a text's
    ids are those of its words in turn. Where the tokenizer makes no difference between
    ``The``, ``the`` and the start of ``the.``, neither does the memory.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype("<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        # Added tokens are cut out of a text before anything else, so one can part words that share a call.
        self.parting = next(((token.content, i) for i, token in self.tokenizer.get_added_tokens_decoder().items()
                             if not (token.normalized or token.single_word or token.lstrip or token.rstrip)), None)
        normalizer = json.loads(spec)["normalizer"] or {}
        self.folds = any(n["type"] == "Lowercase" for n in [normalizer, *normalizer.get("normalizers", [])])
        # No token holds a letter and a mark after it, and a word ends alike before a mark and alone.
        self.parts_marks = (not any(map(_LETTER_AND_MARK.search, self.tokenizer.get_vocab()))
                            and self._ids("then.") == self._ids("then") + self._ids("."))
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _words(self, text: str | None) -> list[bytes]:
        data = (text or "").encode()
        lower = data.lower() if self.folds else data
        if any(token in lower for token in self.added):
            return data.split()
        return (_LAST_MARKS.sub(rb" \1", lower) if self.parts_marks else lower).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian integers of ``id_type``."""
        words = [self._words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        once = {}
        for word, ids in self._encode_words(set().union(*words) - self.known.keys()):
            (self.known if len(word) <= REMEMBERED_BYTES else once)[word] = ids
        known = self.known if not once else {**self.known, **once}
        return [b"".join(map(known.__getitem__, w)) for w in words]

    def _encode_words(self, words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids. Words share calls, since a call takes longer than a word."""
        token, token_id = self.parting or ("", None)
        mark = token.encode()
        shared = [w for w in words if mark not in w]
        calls = [[w] for w in words if mark in w] + [shared[i:i + CALL_WORDS] for i in range(0, len(shared), CALL_WORDS)]
        found = self.tokenizer.encode_batch_fast([mark.join(call).decode() for call in calls], add_special_tokens=False)
        for call, encoding in zip(calls, found):
            ids = np.array(encoding.ids, self.id_type)
            cuts = np.flatnonzero(ids == token_id) if len(call) > 1 else np.zeros(0, np.int64)
            size, data = self.id_type.itemsize, ids.tobytes()
            for word, start, end in zip(call, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]):
                yield word, data[start * size:end * size]


@lru_cache(maxsize=2)
def _loaded(spec: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(spec)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or local path; Hadoop writes ``file:/x`` for ``file:///x``."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and
                                  not path.startswith("file://") else path)


class _SequenceFile:
    """Packs ids into sequences and writes them a batch at a time."""

    def __init__(self, sink, length: int, id_type: np.dtype):
        self.schema, self.length, self.id_type = sequence_schema(length, id_type), length, id_type
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.held, self.n_held, self.ends, self.n_tokens = [], 0, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        self.ends.append((doc_id, self.n_held))
        self.n_tokens += len(ids)
        if self.n_held >= BATCH_SEQUENCES * self.length:
            self._write(self.n_held // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES)

    def _write(self, rows: int) -> None:
        """Write ``rows`` sequences, padding what is missing; keep the rest."""
        ids, size = np.concatenate([*self.held, np.zeros(0, self.id_type)]), rows * self.length
        full = np.zeros(size, self.id_type)
        full[:len(ids)] = ids[:size]
        mask = (np.arange(size) < len(ids)).astype(np.uint8)
        done = [(d, e) for d, e in self.ends if e <= size]
        at = np.array([(e - 1) // self.length for _, e in done], dtype=np.int64)
        ends = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(at, np.arange(rows + 1)), pa.int32()),
            pa.array([{"doc_id": d, "end": e - int(r) * self.length} for (d, e), r in zip(done, at)],
                     self.schema.field("ends").type.value_type))
        table = pa.table([pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
                          pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length), ends], schema=self.schema)
        self.writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
        self.held, self.n_held = [ids[size:]], max(0, len(ids) - size)
        self.ends = [(d, e - size) for d, e in self.ends if e > size]

    def close(self) -> None:
        if self.n_held:
            self._write(-(-self.n_held // self.length))
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) in doc_id order into token files under ``folder``.

    ``folder`` is a URI that every executor can write. Each document ends with
    ``end_id``, an id of the vocabulary; a null or empty text is that id alone. Null ids come first, and
    rows with equal ids are ordered by text. Returns the files in order: ``part``,
    ``file``, ``n_documents``, ``n_tokens`` and ``start``, the tokens before it.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _located(folder)
        system.create_dir(root, recursive=True)
        tokenizer = _loaded(spec.value)
        part, file, end = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.arrow", np.array([end_id], tokenizer.id_type).tobytes()
        n_documents = 0
        with system.open_output_stream(f"{root}/{file}") as sink:
            packed = _SequenceFile(sink, length, tokenizer.id_type)
            for batch in batches:
                for rows in text_slices(batch):
                    encoded = tokenizer.encode(rows.column("text").to_pylist())
                    for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                        packed.add(doc_id, np.frombuffer(ids + end, tokenizer.id_type))
                        n_documents += 1
            packed.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{file}", "n_documents": n_documents,
                                           "n_tokens": packed.n_tokens}],
                                         pa.schema({"part": pa.int32(), "file": pa.string(), "n_documents": pa.int64(),
                                                    "n_tokens": pa.int64()}))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tied = texts.withColumn("tie", F.xxhash64("text"))
    files = saved(tied.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
                  .mapInArrow(write, _FILES)).where("n_documents > 0")
    # One row a file, so this window is small whatever the corpus.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def open_sequences(file: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file; a local one is mapped into memory."""
    system, path = _located(file)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path))


def sequence(reader: pa.ipc.RecordBatchFileReader, index: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence, as views of the file's memory."""
    batch, row = reader.get_batch(index // BATCH_SEQUENCES), index % BATCH_SEQUENCES
    return tuple(batch.column(c)[row].values.to_numpy() for c in ("ids", "mask"))


def read_documents(reader: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[int | None, np.ndarray]]:
    """The file's documents in order, each with its ids; holds one batch and one document at a time."""
    held = []
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids, at, length = batch.column("ids").flatten().to_numpy(), 0, batch.schema.field("ids").type.list_size
        for row, ends in enumerate(batch.column("ends").to_pylist()):
            for document in ends:
                stop = row * length + document["end"]
                yield document["doc_id"], np.concatenate([*held, ids[at:stop]])
                held, at = [], stop
        held.append(ids[at:])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            start, out = row["start"], []
            for doc_id, ids in read_documents(open_sequences(row["file"])):
                out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_checksums(files: DataFrame) -> DataFrame:
    """Read token files back: each document's place in the whole stream, length, and checksum of its ids as 32-bit integers."""
    return (files.select("file", "start").repartition(max(1, min(files.count(), MOST_READERS)))
            .mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def run_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token files with end id 2, and read every document back from them."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return document_checksums(write_token_files(docs, new_workspace(spark, "tokens"), tokenizer_file, end_id=2))
