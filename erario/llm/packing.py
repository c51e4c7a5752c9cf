"""Fixed-length training sequences: all documents' tokens in a row, cut every so many.

A first pass turns texts into token ids, stores them and numbers the tokens within each partition. Prefix sums over the
partitions' totals then tell where each document starts among all tokens, so that sequences can be cut without moving a
text. A document that crosses a border is cut there; each piece records where it lies in its document and sequence. Only
the last sequence needs padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.session import run_dir

#: How the byte-level vocabulary parts a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BYTES = 4
#: White space of a length that the tokenizer's own pattern can't take in.
LONG_BLANK = re.compile(r"(?<!\s)\s{50000,}")


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte strings and their ids from a rank file, by default that of 50,000 entries in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Ids of a text. Of a long blank, all but the last character form one part, as in a short one; a blank that ends the text is one part."""
    in_parts, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PARTS, r"(?s:.+)"))

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for blank in LONG_BLANK.finditer(text) if len(text) >= 50000 else ():
            end = blank.end() - (blank.end() < len(text))
            ids += in_parts.encode_ordinary(text[at : blank.start()]) + whole.encode_ordinary(text[blank.start() : end])
            at = end
        return ids + in_parts.encode_ordinary(text[at:])

    return encode


def tokenize(docs: DataFrame, ranks: dict[bytes, int], end_id: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, ids, part, before): each text's ids and the end's as little-endian 32-bit numbers, in the order of the scan.

    ``part`` numbers the partition and ``before`` counts the tokens ahead of the document in it. Names of special tokens in
    a text are ordinary text. Null and empty texts have the end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text = text_encoder(shared.value)
        before = 0
        for batch in batches:
            ids = [np.array([*encode_text(t or ""), end_id], dtype="<u4").tobytes() for t in batch["text"]]
            counts = np.fromiter(map(len, ids), dtype="int64", count=len(ids)) // ID_BYTES
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "part": batch["part"], "before": starts})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"doc_id {id_type}, ids binary, part int, before long")


def pack(tokens: DataFrame, length: int = 2048) -> DataFrame:
    """Every piece of every document with its place; ``tokens`` as ``tokenize`` makes them, but stored.

    Returned are doc_id, start (the document's tokens before the piece), ids, doc_tokens, sequence_id and offset (the place in
    the sequence). Repeated rows are documents of their own. An empty table has no sequences.
    """
    size = (F.octet_length("ids") / ID_BYTES).cast("long")
    totals = tokens.groupBy("part").agg(F.sum(size).alias("n"))  # one row a partition
    ahead = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = tokens.join(F.broadcast(totals.select("part", ahead.alias("ahead"))), "part")
    placed = placed.select("doc_id", "ids", size.alias("doc_tokens"), (F.col("ahead") + F.col("before")).alias("at"))
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)

    def piece(s):
        start = F.greatest(s * length - F.col("at"), F.lit(0))
        end = F.least((s + 1) * length - F.col("at"), F.col("doc_tokens"))
        cut = F.substring("ids", (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int"))
        return F.struct(start.alias("start"), cut.alias("ids"), s.alias("sequence_id"), (F.col("at") + start - s * length).alias("offset"))

    pieces = F.transform(F.sequence(F.floor(F.col("at") / length), last), piece)
    return placed.select("doc_id", "doc_tokens", F.inline(pieces)).select("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """(sequence_id, ids, n_tokens): the pieces of each sequence joined and padded to ``length``."""
    joined = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    ids = F.aggregate("pieces", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    n = F.octet_length("ids") / ID_BYTES
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), (length - n).cast("int")))
    return joined.select("sequence_id", ids.alias("ids")).select("sequence_id", F.concat("ids", pad).alias("ids"), n.cast("int").alias("n_tokens"))


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 1, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``pack`` of the texts of ``docs``, with their tokens stored in the shared folder so that each text is read once."""
    path = run_dir(docs.sparkSession, "tokens")
    tokens = tokenize(docs, ranks or load_ranks(), end_id)
    tokens.write.option("compression", "zstd").parquet(path)
    return pack(docs.sparkSession.read.schema(tokens.schema).parquet(path), length)
