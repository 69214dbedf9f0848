"""Packing tokenised texts into training sequences under several limits at once."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
LONG_BLANK = 100_000  # the fast encoder fails on much longer runs of white space
BLANK_RUN = re.compile(rf"\s{{{LONG_BLANK}}}")
OUTPUT_BYTES = 8 << 20

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long"
)


@cache
def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Text to ids with the rank file `vocabulary`; control strings in a text are ordinary text."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(text: str) -> list[int]:
        if len(text) > LONG_BLANK and BLANK_RUN.search(text):
            return slow_encoder(vocabulary)(text)
        return encode(text)

    return ids


@cache
def slow_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """The same ids from the vocabulary's JSON file, by a slower library without a limit on runs of white space."""
    tokenizer = Tokenizer.from_file(f"{os.path.splitext(vocabulary)[0]}.json")
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@dataclass
class Piece:
    """Tokens start to end of a document whose tokens before `loss_from` bear no loss."""

    doc_id: int | None
    ids: np.ndarray
    loss_from: int
    start: int
    end: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.loss_from))

    def cut(self, tokens: int, loss: int) -> Piece | None:
        """Splits off the longest front part within both limits, which it returns."""
        free = max(0, self.loss_from - self.start)
        size = min(tokens, free + loss, self.end - self.start)
        if size <= 0:
            return None
        front = Piece(self.doc_id, self.ids, self.loss_from, self.start, self.start + size)
        self.start += size
        return front


@dataclass
class Packer:
    """Fills sequences piece by piece; `finished` holds those that are full."""

    limits: np.ndarray  # tokens, segments, loss-bearing tokens
    most_open: int
    rooms: np.ndarray = field(init=False)
    bins: list[list[Piece]] = field(default_factory=list)
    finished: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.rooms = np.zeros((0, 3), np.int64)

    def _put(self, at: int, piece: Piece) -> None:
        self.bins[at].append(piece)
        self.rooms[at] -= piece.demand
        if (self.rooms[at] <= 0).any():
            self._close(at)

    def _close(self, at: int) -> None:
        self.finished.append(self.bins.pop(at))
        self.rooms = np.delete(self.rooms, at, axis=0)

    def add(self, piece: Piece) -> None:
        tokens, _, loss = self.limits
        while piece.end - piece.start >= tokens or piece.demand[2] > loss:
            self.finished.append([piece.cut(tokens, loss)])
        while piece.start < piece.end:
            demand = np.array(piece.demand)
            fits = (self.rooms >= demand).all(axis=1)
            if fits.any():
                # The open sequence whose room, as shares of the limits, points most the piece's way.
                score = (self.rooms / self.limits) @ (demand / self.limits)
                self._put(int(np.where(fits, score, -1.0).argmax()), piece)
                return
            if len(self.bins) < self.most_open:
                self.bins.append([])
                self.rooms = np.vstack([self.rooms, self.limits])
                self._put(len(self.bins) - 1, piece)
                return
            self._fill(int(self.rooms[:, 0].argmin()), piece)

    def _fill(self, at: int, piece: Piece) -> None:
        front = piece.cut(self.rooms[at][0], self.rooms[at][2])
        if front is None:
            self._close(at)
        else:
            self._put(at, front)

    def finish(self) -> None:
        """Joins what is left in open sequences, so that only the last one keeps a gap."""
        left = [piece for pieces in self.bins for piece in pieces]
        self.bins, self.rooms, self.most_open = [], np.zeros((0, 3), np.int64), 1
        for piece in left:
            self.add(piece)
        while self.bins:
            self._close(0)


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    length: int = 1024,
    most_segments: int = 64,
    most_loss: int | None = None,
    most_open: int = 32,
) -> DataFrame:
    """Packs every text into sequences of at most `length` tokens; one row per piece.

    `docs` needs doc_id and text, and may have prompt: a text put before it whose tokens bear no
    loss. Each example gets one end token. A sequence holds at most `length` tokens,
    `most_segments` pieces and `most_loss` loss-bearing tokens (default: no limit of its own).
    Long examples fill whole sequences first. The rest goes to the open sequence whose remaining
    room has the largest dot product with what the piece needs, and is cut when none has room.

    Returns doc_id, start (tokens of the example before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, loss_tokens, sequence_id and offset within the sequence. NULL and
    empty texts are one end token; rows with a NULL or repeated doc_id are packed like others.
    Each task packs its own rows, without a shuffle, and leaves at most one sequence with a gap.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    limits = np.array([length, most_segments, most_loss or length], np.int64)

    def rows(sequences: list[list[Piece]], first: int) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for number, pieces in enumerate(sequences, first):
            offset = 0
            for p in pieces:
                tokens, _, loss = p.demand
                ids = p.ids[p.start : p.end].tobytes()
                out.append((p.doc_id, p.start, tokens, ids, len(p.ids), loss, number, offset))
                offset += tokens
                size += len(ids)
            if size >= OUTPUT_BYTES:
                yield _batch(out)
                out, size = [], 0
        if out:
            yield _batch(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        packer = Packer(limits, most_open)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text, prompt in zip(*(column.to_pylist() for column in batch.columns)):
                before = encode(prompt) if prompt else []
                ids = np.array([*before, *encode(text or ""), END_ID], "<u4")
                packer.add(Piece(doc_id, ids, len(before), 0, len(ids)))
                if len(packer.finished) * length * 4 >= OUTPUT_BYTES:
                    yield from rows(packer.finished, number)
                    number += len(packer.finished)
                    packer.finished = []
        packer.finish()
        yield from rows(packer.finished, number)

    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), "text", prompt.cast("string").alias("prompt")).mapInArrow(
        run, PIECES
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
