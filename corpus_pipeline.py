"""From raw documents to shards of a training corpus.

Each stage takes (spark, docs, root) and returns what it keeps, with the columns of ``docs``; the last adds the shard and
the place in it. ``root`` holds the tables that stages need beside the documents: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.decontamination import find_items
from erario.llm.mixing import count_words, mix_sources
from erario.llm.near_duplicates import keep_one_of_each
from erario.llm.quality import score_quality
from erario.llm.sharding import shard_by_bytes
from erario.session import run_dir


def _whole(docs: DataFrame, *columns) -> DataFrame:
    """Each row in one column, so that names which an operator adds can't clash, beside the columns it needs."""
    return docs.select(F.struct("*").alias("row"), *columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return docs.where(score_quality(docs, spark.read.parquet(f"{root}/labels.parquet")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles chain together at 4 bits or fewer."""
    return keep_one_of_each(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth of the words stem from benchmark items."""
    found = find_items(_whole(docs, "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 5, 2, 1 in turn, none above 3 times its size."""
    mixed = mix_sources(_whole(docs, "doc_id", "source", count_words(F.col("text")).alias("words")), F.col("words"))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_by_bytes(docs, 24)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to ``<root>/documents.parquet``, writing each one's result to the shared folder."""
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
