"""Documents as files of token ids, in ascending document order, and reads of them.

A file has blocks of ids and a table of its documents. Each block names its
number of ids, its length in bytes and the CRC-32 of its ids, and is coded on
its own (see ``range_coder``). The table follows the blocks: ids and token
counts of the documents, its own CRC-32 and its length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm.common import by_size, saved, table
from ticklake.llm.range_coder import decode, encode
from ticklake.session import fresh_subdir

MAGIC = b"TOKENS01"
HEAD = struct.Struct("<III")
END_ID = 1
BLOCK_IDS = 4096
SIDE_BY_SIDE = 2048
BATCH_CHARS = 1 << 20
MEMO_WORDS = 800_000
ASCII_SPACE = re.compile(r"[\x20\x09-\x0D]+")


@lru_cache(maxsize=2)
def _encoder(path: str):
    """A function from texts to their ids as 16-bit numbers.

    The tokenizer drops white space and never joins what it parts, so each
    word is encoded once and its ids are kept.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}

    def ids(texts: list[str]) -> list[np.ndarray]:
        if len(known) > MEMO_WORDS:
            known.clear()
        cuts = [ASCII_SPACE.split(t) for t in texts]
        new = list({w for cut in cuts for w in cut if w not in known})
        for word, found in zip(new, model.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u2").tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, cut)), "<u2") for cut in cuts]

    return ids


class TokenFile:
    """Writes documents to one file, a group of full blocks at a time."""

    def __init__(self, out) -> None:
        self.out, self.waiting, self.size, self.documents = out, [], 0, []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BLOCK_IDS * SIDE_BY_SIDE:
            self.flush(self.size // BLOCK_IDS * BLOCK_IDS)

    def flush(self, size: int) -> None:
        """Writes the first ``size`` waiting ids; only the last block of a file may be short."""
        ids = np.concatenate([np.empty(0, "<u2"), *self.waiting])
        self.waiting, self.size = [ids[size:]], len(ids) - size
        for at in range(0, size, BLOCK_IDS * SIDE_BY_SIDE):
            part = ids[at : min(at + BLOCK_IDS * SIDE_BY_SIDE, size)]
            width = min(BLOCK_IDS, len(part))
            rows = np.append(part, np.zeros(-len(part) % width, "<u2")).reshape(-1, width)
            for row, coded in enumerate(encode(rows)):
                own = part[row * width : (row + 1) * width]
                self.out.write(HEAD.pack(len(own), len(coded), zlib.crc32(own.tobytes())) + coded)

    def close(self) -> None:
        self.flush(self.size)
        listed = zlib.compress(json.dumps(self.documents).encode())
        self.out.write(HEAD.pack(0, len(listed), zlib.crc32(listed)) + listed)
        self.out.close()


def read_file(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file and their ids; a damaged block or table is an error."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    at, blocks = len(MAGIC), []
    while True:
        size, length, check = HEAD.unpack_from(data, at)
        at += HEAD.size + length
        blocks.append((size, data[at - length : at], check))
        if not size:
            break
    _, listed, check = blocks.pop()
    if zlib.crc32(listed) != check:
        raise ValueError("the table of documents is damaged")
    waiting, ready = np.empty(0, "<u2"), 0
    groups = iter(range(0, len(blocks), SIDE_BY_SIDE))
    for doc_id, length in json.loads(zlib.decompress(listed)):
        while len(waiting) - ready < length:
            first = next(groups)
            group = blocks[first : first + SIDE_BY_SIDE]
            rows = decode([coded for _, coded, _ in group], max(size for size, _, _ in group)).astype("<u2")
            parts = [row[:size] for row, (size, _, _) in zip(rows, group, strict=True)]
            if any(zlib.crc32(p.tobytes()) != check for p, (_, _, check) in zip(parts, group, strict=True)):
                raise ValueError("a block of ids is damaged")
            waiting, ready = np.concatenate([waiting[ready:], *parts]), 0
        yield doc_id, waiting[ready : ready + length]
        ready += length


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Writes ``docs`` (``doc_id, text``) as token files and returns their stored list.

    The list has ``position``, ``file`` and ``n_ids``; files in the order of
    ``position`` have the documents in ascending order. Each document ends with
    the id 1. Rows without an id come first, and rows with the same id follow
    the order of their texts' hashes.
    """
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, total, file = f"{path}/{uuid.uuid4().hex}.tok", 0, None
        ids_of = _encoder(tokenizer_file)
        end = np.array([END_ID], "<u2")
        for batch in batches:
            rows = iter(batch["doc_id"].to_pylist())
            for group in by_size((t.as_py() or "" for t in batch["text"]), BATCH_CHARS):
                for ids in ids_of(group):
                    file = file or TokenFile(files.open_output_stream(name, compression=None))
                    file.add(next(rows), np.append(ids, end))
                    total += len(ids) + 1
        if file:
            file.close()
            position = TaskContext.get().partitionId()
            yield pa.record_batch({"position": pa.array([position], pa.int64()), "file": [name], "n_ids": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return saved(ordered.mapInArrow(write, "position long, file string, n_ids long"), "token-files")


def read_token_files(spark: SparkSession, listed: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the listed files.

    Only the list of files reaches the driver, to add up where each one starts.
    """
    names = [(row["file"], row["n_ids"]) for row in listed.orderBy("position").collect()]
    starts = np.cumsum([0, *(n for _, n in names)]).tolist()
    rows = [(name, start) for (name, _), start in zip(names, starts[:-1], strict=True)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with files.open_input_file(name) as file:
                    data = file.read()
                found = []
                for doc_id, ids in read_file(data):
                    found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                fields = zip(*found, strict=True)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in fields], ["doc_id", "start", "n_tokens", "ids_crc32"])

    places = spark.createDataFrame(rows, "file string, start long").repartition(max(1, len(rows)), "file")
    return places.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document lies in the token files, and the checksum of its ids as read back from them.

    A null text counts as empty and has only the end id. An empty table gives
    no rows. The tokenizer defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names; its ids must be below 65,536.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_subdir(spark, "tokens")
    docs = table(spark, root, "documents").select(F.col("doc_id").cast("long"), "text")
    return read_token_files(spark, write_token_files(docs, folder, tokenizer_file), folder)
