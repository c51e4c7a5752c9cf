"""WARC archives compressed with Zstandard: one frame a record, all with a dictionary that leads each file.

An archive starts with a skippable frame that holds the dictionary; readers load it before anything else. Records are
frames of their own, so that each can be decoded alone. Spark's text writer puts the files on any storage it knows: its
line separator is set to an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers: dictionary frame of a .warc.zst file, and the first of the 16 kinds of skippable frame.
DICTIONARY_MAGIC, SKIPPABLE_MAGIC = 0x184D2A5D, 0x184D2A50
EMPTY_FRAME = SKIPPABLE_MAGIC.to_bytes(4, "little") + bytes(4)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, "
    "payload binary, problem string"
)


def train_dictionary(pages: DataFrame, payload: Column, pages_sampled: int = 1000, largest: int = 1 << 16, size: int = 1 << 15) -> bytes:
    """A compression dictionary from about ``pages_sampled`` payloads of up to ``largest`` bytes, picked by hash."""
    total = pages.count()
    sample = pages.select(payload.alias("payload")).where(F.octet_length("payload").between(1, largest))
    picked = sample.where(F.pmod(F.xxhash64("payload"), F.lit(max(total, 1))) < pages_sampled).limit(2 * pages_sampled)
    samples = sorted(bytes(r[0]) for r in picked.collect())
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few pages: their plain content serves as well
        return b"".join(samples)[:size]


def encode_record(record_id: str, kind: str, uri: str | None, refers_to: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """One record; a revisit keeps the response's headers, with the full payload's length, but not its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        head.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = lines.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in rest)}


def decode_record(data: bytes) -> dict:
    """A record's fields; ``problem`` says what is wrong with its headers, lengths or digest, if anything is."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    row = dict.fromkeys(("record_id", "record_type", "uri", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"))
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]
    if not version.startswith("WARC/1.") or missing:
        return row | {"problem": f"not a WARC record, or without {', '.join(missing) or 'version'}"}
    row |= {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri")}
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": f"content length {length}, block of {len(rest) - 4}"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _headers(http)[1].get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if row["record_type"] == "revisit":
        refers_to = fields.get("warc-refers-to", "").strip("<>")
        problem = None if refers_to and stated.isdigit() else "a revisit without the record or length it refers to"
        return row | {"refers_to": refers_to, "payload_bytes": int(stated or 0), "payload_digest": digest, "problem": problem}
    actual = hashlib.sha256(payload).hexdigest()
    problem = f"payload length {stated}, payload of {len(payload)}" if stated != str(len(payload)) else None
    if digest and digest != actual:
        problem = "the payload doesn't have the stated digest"
    return row | {"payload_bytes": len(payload), "payload_digest": actual, "payload": payload, "problem": problem}


def frames(data: bytes) -> Iterator[bytes]:
    """Each frame of an archive, decoded with the dictionary that leads it."""
    dictionary, at, view = None, 0, memoryview(data)
    while at < len(data):
        magic = int.from_bytes(view[at : at + 4], "little")
        if magic & ~15 == SKIPPABLE_MAGIC:
            end = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = bytes(view[8:end])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at = end
            continue
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts = []
        while not frame.eof:
            if at >= len(data):
                raise zstandard.ZstdError("the last frame is cut off")
            piece = view[at : at + (1 << 14)]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record for every page to archives in the folder ``path``, one file for each partition.

    Of pages with equal payloads of ``least_bytes`` or more, that with the smallest id is a response and the others
    revisit it; rows that repeat the smallest id are responses too. Null html is an empty payload. Pages without id
    get records without number; those without url, records without target. An empty table writes no records.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("order"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("order").cast("string").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    content = train_dictionary(pages, payload)
    dictionary = spark.sparkContext.broadcast(content)  # its size is a parameter of the training

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        content = dictionary.value
        lead = DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
        yield pd.DataFrame({"frame": [lead]})
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None, write_checksum=True)
        for batch in batches:
            out = []
            for i, uri, data, digest, first in zip(batch.id, batch.url, batch.payload, batch.digest, batch["first"]):
                kind = "response" if first is None or first == i else "revisit"
                record = encode_record(f"urn:page:{i or ''}", kind, uri, f"urn:page:{first}", data, digest, date)
                out.append(compressor.compress(record))
            yield pd.DataFrame({"frame": out})

    joined = rows.join(repeated, "digest", "left").select("id", "url", "payload", "digest", "first")
    encoded = joined.mapInPandas(encode, "frame binary")
    encoded.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, checked; ``problem`` is null for sound ones.

    After a frame that can't be decoded, a row with its problem stands for the rest of that file. Without ``payloads``
    that column is null, and only lengths and digests leave the workers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                try:
                    for frame in frames(data):
                        rows.append(decode_record(frame) | ({} if payloads else {"payload": None}))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows)
                            rows = []
                except zstandard.ZstdError as e:
                    rows.append(dict.fromkeys(decode_record(b"")) | {"problem": f"unreadable frame: {e}"})
                if rows:
                    yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(decode, RECORD)
