"""Jobs over a folder of corpus tables: each applies one operator to the whole of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.collocations import mine_phrases
from erario.llm.decontamination import find_items, ids_digest
from erario.llm.language_model import score_texts, train_model
from erario.llm.mixing import count_words, mix_sources
from erario.llm.near_duplicates import fingerprint_documents, group_fingerprints
from erario.llm.page_text import extract_text
from erario.llm.packing import pack_documents
from erario.llm.quality import score_quality
from erario.llm.ranked_search import search
from erario.llm.repeats import remove_repeats
from erario.llm.sharding import shard_by_bytes, text_bytes
from erario.llm.warc import read_archives, write_archives
from erario.llm.weighted_sampling import as_text, fingerprint, likeness, with_next
from erario.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, each row numbered within its shard."""
    placed = shard_by_bytes(_table(spark, root, "documents"), 24)
    return placed.select(
        "doc_id",
        (text_bytes(F.col("text")) + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn, none above 3 times its size."""
    docs = _table(spark, root, "documents").select("doc_id", "source", count_words(F.col("text")).alias("words"))
    mixed = mix_sources(docs, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold 13 consecutive words of a benchmark item, how many words so, and of which items."""
    found = find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), ids_digest().alias("items_sha256"), "contaminated")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over four-word shingles chain together at 4 or fewer bits."""
    prints = fingerprint_documents(_table(spark, root, "documents")).select("doc_id", "fingerprint").checkpoint()
    grouped = prints.join(group_fingerprints(prints, max_bits=4), "fingerprint")
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to compressed WARC archives in the shared folder and list the records read back from them."""
    path = run_dir(spark, "archives")
    write_archives(_table(spark, root, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "uri", "problem"
    )


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def compare_edited_texts(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of an edit whose last third comes from the next document, and how alike they are."""
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", ["text"], {"print": fingerprint(F.col("text"))})
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    pairs = pairs.withColumn("edited_print", fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of the ids; the others are held out."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    score = score_quality(docs, _table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every text under a bigram model learned from six sevenths of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    parts, total, distinct = train_model(docs.where(~held_out))
    scored = score_texts(docs.withColumn("held_out", held_out), parts, total, distinct)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without the bytes of any 200-byte string that also starts elsewhere."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs, 200).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    found = search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), top=50)
    return found.select("item_id", "rank", "doc_id", "score")


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's first 2,000 phrases of two to five words that occur together far more often than chance."""
    return mine_phrases(_table(spark, root, "documents"), least=100, longest=5, top=2000)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    pieces = pack_documents(_table(spark, root, "documents"), length=2048, end_id=1)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
