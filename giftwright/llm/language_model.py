"""A Katz back-off language model of the corpus, and the score of every text under it.

The texts are encoded in chunks. What a chunk needs to know of the whole corpus it asks for: it sends
its distinct words, then its distinct word pairs, to buckets by hash, with its own training counts.
Each bucket adds up the counts, keeps them as its part of the model, and answers every chunk in the
order asked. So a frequent word costs one entry per chunk, not one row per occurrence, and no task
holds more than its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.session import stored


CHUNK_BYTES = 4 << 20
BUCKET_KEYS = 1_500_000
LARGEST_DISCOUNTED = 5  # counts up to here get a Good-Turing discount of their own
START = np.uint64(0xFFFFFFFF)  # stands before the first word of a text
END_WORD = b""

CHUNKS = (
    "chunk long, doc_ids array<long>, held_out binary, sizes binary, tokens binary, words binary, counts binary, "
    "n_words long"
)
# kind: 'ask', 'answer', 'model' or 'context'; a to d are packed arrays
MESSAGES = "kind string, bucket long, chunk long, a binary, b binary, c binary, d binary, stats array<long>"
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def packed(values: np.ndarray) -> bytes:
    """Compresses an array with its first bytes together, then its second bytes and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {
        "long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "double": pa.float64(),
        "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
    }
    fields = [column.split() for column in schema.split(", ")]
    arrays = [pa.array([row.get(name) for row in rows], kinds[kind]) for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


@dataclass(frozen=True)
class Discounts:
    """What Good-Turing takes off each count, from how many kinds occur once, twice and so on.

    r occurrences stand for (r + 1) n[r+1] / n[r]. Where that is no number between 0 and r, which
    small or odd data can give, the discount is that of the count below, at first one half. Counts
    above the largest are lowered by as much as the largest, so that every context leaves something
    for words not seen after it.
    """

    amounts: tuple[float, ...]

    @classmethod
    def of(cls, n_kinds: list[int]) -> Discounts:
        amounts, last = [0.0], 0.5
        for r in range(1, LARGEST_DISCOUNTED + 1):
            estimate = (r + 1) * n_kinds[r + 1] / n_kinds[r] if n_kinds[r] else 0.0
            last = r - estimate if 0 < estimate < r else last
            amounts.append(last)
        return cls(tuple(amounts))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.array(self.amounts)[np.minimum(counts, LARGEST_DISCOUNTED).astype(np.int64)]


@dataclass(frozen=True)
class WordModel:
    """Probability of single words; one more word stands for all that training texts lack."""

    total: int
    distinct: int
    discounts: Discounts
    unknown: float

    @classmethod
    def of(cls, stats: list[int]) -> WordModel:
        total, distinct, *n_kinds = stats
        discounts = Discounts.of(n_kinds)
        amounts = discounts.amounts
        taken = sum(n * d for n, d in zip(n_kinds[:-1], amounts)) + (distinct - sum(n_kinds[:-1])) * amounts[-1]
        return cls(total, distinct, discounts, taken / total if total else 1.0)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        seen = (counts - self.discounts(counts)) / max(self.total, 1)
        return np.where(counts > 0, seen, self.unknown)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / (self.total + 0.1 * (self.distinct + 1))


def _stats(counts: np.ndarray) -> list[int]:
    """Sum of counts, kinds that occur, and kinds that occur 0 (left out), 1, 2 ... times."""
    few = np.bincount(np.minimum(counts, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)
    return [int(counts.sum()), int((counts > 0).sum()), 0, *few[1 : LARGEST_DISCOUNTED + 2].tolist()]


def _encoded(docs: DataFrame, tenths_held_out: int, chunk_bytes: int) -> DataFrame:
    """Chunks of texts as numbers into the chunk's own word list."""

    def chunk(rows: list[tuple], number: int) -> dict:
        ids: dict[bytes, int] = {}
        new = count()
        tokens, sizes, held = [], [], []
        for doc_id, text in rows:
            words = text.lower().split()  # on bytes: A-Z and ASCII white space only
            words.append(END_WORD)
            for word in words:
                if word not in ids:
                    ids[word] = next(new)
            tokens.append(np.fromiter(map(ids.__getitem__, words), np.uint32, len(words)))
            sizes.append(len(words))
            held.append(crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 < tenths_held_out)
        all_tokens = np.concatenate(tokens)
        trained = np.repeat(~np.array(held), sizes)
        return {
            "chunk": number,
            "doc_ids": [doc_id for doc_id, _ in rows],
            "held_out": packed(np.array(held)),
            "sizes": packed(np.array(sizes, np.int64)),
            "tokens": packed(all_tokens),
            "words": packed(np.fromiter(map(xxhash.xxh64_intdigest, ids), np.uint64, len(ids))),
            "counts": packed(np.bincount(all_tokens[trained], minlength=len(ids)).astype(np.uint32)),
            "n_words": len(ids),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                size += len(row[1])
                if size >= chunk_bytes:
                    yield _batch([chunk(rows, number)], CHUNKS)
                    rows, size, number = [], 0, number + 1
        if rows:
            yield _batch([chunk(rows, number)], CHUNKS)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, CHUNKS)


def _dealt(buckets: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, places) with the places of each bucket in their order."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    for bucket in range(n_buckets):
        if cuts[bucket] < cuts[bucket + 1]:
            yield bucket, order[cuts[bucket] : cuts[bucket + 1]]


def _answered(asks: DataFrame, n_buckets: int, answer) -> DataFrame:
    """Sends messages to their buckets and lets `answer(bucket, messages)` reply to all of one bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, messages in groupby(_rows(batches), key=lambda row: row["bucket"]):
            for reply in answer(bucket, list(messages)):
                yield _batch([reply], MESSAGES)

    return asks.repartition(n_buckets, "bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(run, MESSAGES)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys, their total counts, and for each of the arrays the keys' places among them."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    return distinct, totals, np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def _word_counts(chunks: DataFrame, n_buckets: int) -> DataFrame:
    """Numbers every word of the corpus and counts it."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = unpacked(row["words"], "u8"), unpacked(row["counts"], "u4")
            for bucket, at in _dealt(words % np.uint64(n_buckets), n_buckets):
                message = {"kind": "ask", "bucket": bucket, "chunk": row["chunk"]}
                places = packed(np.diff(at, prepend=0).astype(np.uint32))
                yield _batch([message | {"a": packed(words[at]), "b": packed(counts[at]), "c": places}], MESSAGES)

    def answer(bucket: int, asks: list[dict]) -> Iterator[dict]:
        words, totals, places = _summed([unpacked(m["a"], "u8") for m in asks], [unpacked(m["b"], "u4") for m in asks])
        ids = np.arange(len(words), dtype=np.uint64) * np.uint64(n_buckets) + np.uint64(bucket)
        if len(ids) and ids[-1] >= START:
            raise ValueError("more than 2^32 distinct words")
        yield {"kind": "model", "bucket": bucket, "a": packed(words), "b": packed(totals), "stats": _stats(totals)}
        for m, place in zip(asks, places):
            reply = {"kind": "answer", "bucket": bucket, "chunk": m["chunk"]}
            yield reply | {"a": packed(ids[place].astype(np.uint32)), "b": packed(totals[place]), "c": m["c"]}

    return _answered(chunks.select("chunk", "words", "counts").mapInArrow(ask, MESSAGES), n_buckets, answer)


@dataclass
class Chunk:
    """A chunk's tokens with what the corpus knows of its words."""

    row: dict

    def __post_init__(self) -> None:
        self.sizes = unpacked(self.row["sizes"], "i8")
        self.held_out = unpacked(self.row["held_out"], "?")
        ids, totals = np.empty(self.row["n_words"], np.uint64), np.empty(self.row["n_words"], np.int64)
        for reply in self.row["answers"]:
            at = np.cumsum(unpacked(reply["c"], "u4"))
            ids[at] = unpacked(reply["a"], "u4")
            totals[at] = unpacked(reply["b"], "i8")
        tokens = unpacked(self.row["tokens"], "u4")
        self.counts = totals[tokens]  # of each token's word
        word = ids[tokens]
        self.begins = np.cumsum(self.sizes) - self.sizes
        context = np.roll(word, 1)
        context[self.begins] = START
        # Each word is followed by one more token, and one token ends each text: so many
        # training tokens follow a context.
        self.followers = np.roll(self.counts, 1)
        self.followers[self.begins] = totals[tokens[self.begins[0] + self.sizes[0] - 1]]
        self.of_training = np.repeat(~self.held_out, self.sizes)
        self.pairs, self.first, self.place = np.unique(
            (context << np.uint64(32)) | word, return_index=True, return_inverse=True
        )

    def pair_buckets(self, total: int, n_buckets: int) -> np.ndarray:
        """Where each pair goes: by its context, and for frequent contexts also by its word."""
        context, word = self.pairs >> np.uint64(32), self.pairs & START
        parts = 1 + self.followers[self.first].astype(np.uint64) * np.uint64(8 * n_buckets) // np.uint64(total + 1)
        mixed = (context * np.uint64(0x9E3779B97F4A7C15)) ^ ((word % parts) * np.uint64(0xD6E8FEB86659FD93))
        return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(n_buckets)

    def asked_contexts(self) -> np.ndarray:
        """Contexts in held-out texts: only there can a pair be new."""
        return np.unique(self.pairs[self.place[~self.of_training]] >> np.uint64(32))


def _with_answers(chunks: DataFrame, **answers: DataFrame) -> DataFrame:
    for name, replies in answers.items():
        per_chunk = replies.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "a", "b", "c")).alias(name))
        chunks = chunks.join(per_chunk, "chunk", "left")
    return chunks


def _pair_counts(chunks: DataFrame, model: WordModel, n_buckets: int) -> DataFrame:
    """Counts every pair of words, and adds up per context what its back-off weight needs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            counts = np.bincount(chunk.place[chunk.of_training], minlength=len(chunk.pairs)).astype(np.uint32)
            word_counts = chunk.counts[chunk.first]
            for bucket, at in _dealt(chunk.pair_buckets(model.total, n_buckets), n_buckets):
                pairs = chunk.pairs[at]
                yield _batch(
                    [
                        {
                            "kind": "ask", "bucket": bucket, "chunk": row["chunk"],
                            "a": packed(np.diff(pairs >> np.uint64(32), prepend=np.uint64(0)).astype(np.uint32)),
                            "b": packed((pairs & START).astype(np.uint32)),
                            "c": packed(counts[at]),
                            "d": packed(word_counts[at].astype(np.uint32)),
                        }
                    ],
                    MESSAGES,
                )
            contexts = chunk.asked_contexts()
            for bucket, at in _dealt(contexts % np.uint64(n_buckets), n_buckets):
                message = {"kind": "context", "bucket": bucket, "chunk": row["chunk"], "a": packed(contexts[at])}
                yield _batch([message], MESSAGES)

    def answer(bucket: int, messages: list[dict]) -> Iterator[dict]:
        yield from (m for m in messages if m["kind"] == "context")
        asks = [m for m in messages if m["kind"] == "ask"]
        if not asks:
            return
        keys = [
            (np.cumsum(unpacked(m["a"], "u4"), dtype=np.uint64) << np.uint64(32)) | unpacked(m["b"], "u4") for m in asks
        ]
        pairs, totals, places = _summed(keys, [unpacked(m["c"], "u4") for m in asks])
        word_counts = np.empty(len(pairs), np.int64)
        for m, place in zip(asks, places):
            word_counts[place] = unpacked(m["d"], "u4")
            yield {"kind": "answer", "bucket": bucket, "chunk": m["chunk"], "a": packed(totals[place].astype(np.uint32))}
        seen = totals > 0
        pairs, totals, word_counts = pairs[seen], totals[seen], word_counts[seen]
        context = pairs >> np.uint64(32)
        yield {
            "kind": "model", "bucket": bucket, "stats": _stats(totals),
            "a": packed(np.diff(context, prepend=np.uint64(0)).astype(np.uint32)),
            "b": packed((pairs & START).astype(np.uint32)), "c": packed(totals.astype(np.uint32)),
        }
        # Per context: the probability of its followers by themselves, and how many have each count.
        contexts, row = np.unique(context, return_inverse=True)
        mass = np.bincount(row, model.probability(word_counts), len(contexts))
        width = LARGEST_DISCOUNTED + 1
        kinds = np.bincount(row * width + np.minimum(totals, LARGEST_DISCOUNTED), minlength=len(contexts) * width)
        kinds = kinds.reshape(-1, width).astype(np.uint32)
        for home, at in _dealt(contexts % np.uint64(n_buckets), n_buckets):
            yield {
                "kind": "sums", "bucket": home, "a": packed(contexts[at]), "b": packed(mass[at]), "c": packed(kinds[at]),
            }

    return _answered(chunks.mapInArrow(ask, MESSAGES), n_buckets, answer)


def _left_over(messages: DataFrame, discounts: Discounts, n_buckets: int) -> DataFrame:
    """Answers for each context: the discounts taken in it, and the share of words not seen after it."""
    amounts = np.array(discounts.amounts)

    def answer(bucket: int, rows: list[dict]) -> Iterator[dict]:
        sums = [m for m in rows if m["kind"] == "sums"]
        contexts = [unpacked(m["a"], "u8") for m in sums] or [np.empty(0, np.uint64)]
        known, place = np.unique(np.concatenate(contexts), return_inverse=True)
        mass = [unpacked(m["b"], "f8") for m in sums] or [np.empty(0)]
        kinds = [unpacked(m["c"], "u4").reshape(-1, len(amounts)) @ amounts for m in sums] or [np.empty(0)]
        unseen = 1 - np.bincount(place, np.concatenate(mass), len(known))
        taken = np.bincount(place, np.concatenate(kinds), len(known))
        for m in rows:
            if m["kind"] == "context":
                asked = unpacked(m["a"], "u8")
                at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
                found = known[at] == asked if len(known) else np.zeros(len(asked), bool)
                reply = np.where(found, (taken[at], unseen[at]), 1.0) if len(known) else np.ones((2, len(asked)))
                yield {"kind": "answer", "bucket": bucket, "chunk": m["chunk"], "a": packed(reply[0]), "b": packed(reply[1])}

    return _answered(messages, n_buckets, answer)


def _scored(chunks: DataFrame, model: WordModel, discounts: Discounts, n_buckets: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            replies = {m["bucket"]: m["a"] for m in row["pair_answers"]}
            totals = np.empty(len(chunk.pairs), np.int64)
            for bucket, at in _dealt(chunk.pair_buckets(model.total, n_buckets), n_buckets):
                totals[at] = unpacked(replies[bucket], "u4")
            contexts = chunk.asked_contexts()
            taken, unseen = np.ones(len(contexts)), np.ones(len(contexts))
            replies = {m["bucket"]: m for m in row["context_answers"] or ()}
            for bucket, at in _dealt(contexts % np.uint64(n_buckets), n_buckets):
                taken[at], unseen[at] = (unpacked(replies[bucket][c], "f8") for c in "ab")

            word_counts, followers = chunk.counts[chunk.first], chunk.followers[chunk.first]
            probability = model.probability(word_counts)
            seen = totals > 0
            new = np.flatnonzero(~seen & (followers > 0))
            at = np.searchsorted(contexts, chunk.pairs[new] >> np.uint64(32))
            probability[new] *= taken[at] / followers[new] / unseen[at]
            probability[seen] = (totals[seen] - discounts(totals[seen])) / followers[seen]

            def per_text(values: np.ndarray) -> list:
                return np.add.reduceat(values, chunk.begins).tolist()

            columns = [
                row["doc_ids"], chunk.held_out, chunk.sizes, per_text((chunk.counts > 0).astype(np.int64)),
                [model.total] * len(chunk.sizes), per_text(np.log10(model.base(chunk.counts))),
                per_text(np.log10(probability)[chunk.place]),
            ]
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            names = [column.split()[0] for column in SCORES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return chunks.mapInArrow(run, SCORES)


def _total_stats(messages: DataFrame) -> list[int]:
    size = LARGEST_DISCOUNTED + 4
    sums = messages.where("kind = 'model'").agg(*[F.sum(F.get("stats", F.lit(i))).alias(f"s{i}") for i in range(size)])
    return [n or 0 for n in sums.first()]


def score_texts(
    docs: DataFrame, tenths_held_out: int = 1, chunk_bytes: int = CHUNK_BYTES, bucket_keys: int = BUCKET_KEYS
) -> DataFrame:
    """Scores each text of `docs` (doc_id, text) with a model learned from those not held out.

    A text is held out when crc32 of its doc_id modulo 10 is below `tenths_held_out`. Tokens are its
    words, A-Z lower-cased, and one end. The probability of a token given the one before is its
    Good-Turing discounted share among the training tokens that follow that one. For a pair that
    training texts lack, the discounts taken in that context are dealt out over all words not seen
    after it, in proportion to their own probability, which is discounted in turn in favour of
    unknown words. So the probabilities of all words and the unknown one add up to one after every
    context.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words counted singly, 0.1
    added to each count) and score, both as sums of log10. NULL and empty texts are one end token.
    Rows with a NULL or repeated doc_id are scored like any other.
    """
    chunks = stored(_encoded(docs, tenths_held_out, chunk_bytes), "encoded-texts")
    size = chunks.agg(F.sum("n_words").alias("words"), F.count("*").alias("chunks")).first()
    if not size["chunks"]:
        return docs.sparkSession.createDataFrame([], SCORES)
    word_buckets = 1 + size["words"] // bucket_keys
    pair_buckets = 1 + 6 * size["words"] // bucket_keys

    words = stored(_word_counts(chunks, word_buckets), "word-counts")
    model = WordModel.of(_total_stats(words))
    chunks = _with_answers(chunks.drop("words", "counts"), answers=words.where("kind = 'answer'"))

    pairs = stored(_pair_counts(chunks, model, pair_buckets), "pair-counts")
    discounts = Discounts.of(_total_stats(pairs)[2:])
    weights = stored(_left_over(pairs.where("kind in ('context', 'sums')"), discounts, pair_buckets), "backoff-weights")
    chunks = _with_answers(chunks, pair_answers=pairs.where("kind = 'answer'"), context_answers=weights)
    return _scored(chunks, model, discounts, pair_buckets)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model scores of the documents table, one text in ten held out."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
