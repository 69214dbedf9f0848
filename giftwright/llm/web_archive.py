"""Writing pages to WARC archives, and a globally ordered index of the captures in them."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.llm.url_filter import host_of
from giftwright.session import run_folder, stored

LINE = "\r\n"
RECORD_END = LINE * 2
LEAST_REVISIT_BYTES = 100
INDEX = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)
INDEX_NAMES = [column.split()[0] for column in INDEX.split(", ")]
ORDER = ["url_key", "captured_at", "page_id"]


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(
    pages: DataFrame, folder: str, captured_at: Column | None = None, records_per_file: int = 5000
) -> None:
    """Writes one WARC record per row of `pages` (page_id, url, html) into gzipped files below `folder`.

    Of records with equal payloads of at least 100 bytes, the one with the smallest page_id holds
    the payload; the others are revisits that refer to it and keep its HTTP head only. A NULL html
    is an empty payload. Line breaks in urls are percent-encoded, and a NULL url leaves the target
    out. `captured_at` (timestamp) defaults to the time of writing.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("payload"),
        (F.current_timestamp() if captured_at is None else captured_at).alias("captured_at"),
    ).withColumns({"digest": F.sha2("payload", 256), "n_bytes": F.octet_length("payload")})
    originals = (
        pages.where(F.col("n_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    rows = pages.join(originals, "digest", "left")
    revisit = F.col("page_id") > F.col("original")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=UTF-8{LINE}Content-Length: "),
        F.col("n_bytes").cast("string"),
        F.lit(LINE * 2),
    )
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    head = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    records = rows.withColumn("block", block).select(F.concat(head, F.lit(LINE * 2), F.col("block")).alias("value"))
    records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file).text(
        folder, compression="gzip"
    )


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(LINE)[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of each record of an unpacked archive, found by the stated lengths."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = _fields(archive[at:end])
        start, length = end + 4, int(fields["content-length"])
        yield at, fields, archive[start : start + length]
        at = start + length + len(RECORD_END)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _capture(archive: str, offset: int, fields: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    n_bytes = int(_fields(head)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != n_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record at {offset} of {archive}")
    return (
        fields.get("warc-target-uri"), fields["warc-date"], _page(fields["warc-record-id"]), n_bytes, digest, kind,
        _page(fields.get("warc-refers-to")), archive, offset,
    )


def _url_key(url: Column) -> Column:
    """The host's labels from the top level down, then path and query: `org,example)/en/1?page=2`."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit("")))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    types = [kinds[column.split()[1]] for column in INDEX.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], INDEX_NAMES)


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of every archive below `folder`, each archive's sorted by url key and time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name = path.as_py()
                archive = gzip.decompress(content.as_py())
                yield _batch([_capture(name, *record) for record in records(archive)])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    captures = files.select("path", "content").mapInArrow(run, INDEX)
    keyed = captures.withColumn("url_key", _url_key(F.col("url_key")))
    return keyed.sortWithinPartitions("archive", *ORDER)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the root's winner is next."""

    def __init__(self, runs: Iterable[Iterable[tuple]]) -> None:
        self.runs = [iter(run) for run in runs]
        # (False, key, run) sorts before (True,), which stands for a run that has ended.
        self.heads = [self._next(i) for i in range(len(self.runs))]
        self.losers = [0] * len(self.runs)
        self.winner = self._play(1) if self.runs else 0

    def _next(self, run: int) -> tuple:
        row = next(self.runs[run], None)
        return (True,) if row is None else (False, row[0], run, row[1])

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self.heads[a][:3] <= self.heads[b][:3] else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and not self.heads[self.winner][0]:
            winner = self.winner
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            node = (winner + len(self.runs)) // 2
            while node:
                if self.heads[self.losers[node]][:3] < self.heads[winner][:3]:
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.winner = winner


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in one order of url key, time and page, from the sorted runs of the archives.

    The key space is dealt out in ranges, and each task merges the parts of all runs in its range
    with a loser tree. The page belongs to the key, so one much-visited url is split as well.
    """

    def key(row: tuple) -> tuple:
        return tuple((value is not None, value) for value in row[:3])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                parts.setdefault(row[7], []).append((key(row), row))
        for part in parts.values():
            part.sort(key=lambda x: x[0])  # one pass over what is in order; a shuffle need not keep it
        out: list[tuple] = []
        for row in LoserTree(parts[name] for name in sorted(parts)):
            out.append(row)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    partitions = max(1, runs.rdd.getNumPartitions())
    return runs.repartitionByRange(partitions, *ORDER).mapInArrow(run, INDEX)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes `pages` to archives, reads them back and returns the merged capture index."""
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "archives") + "/warc"
    write_archives(pages, folder)
    return merged_index(stored(index_runs(spark, folder), "capture-runs"))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """The pages table archived, and its capture index."""
    return archive_pages(spark.read.parquet(f"{root}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "offset",
    )
