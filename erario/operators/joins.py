"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size of a per-file or per-key side that is broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    With a checkpoint folder (``spark.checkpoint.dir``, shared by the
    cluster) the result is a reliable checkpoint there, so later plans start
    from a short scan instead of re-analysing the whole plan that made it;
    without one it is persisted (recomputed from lineage if an executor is lost).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    shared = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` to a side that is usually small, such as one row per file.

    The small side is measured first, so it should be stored or cheap to make. Only when it takes at most ``max_bytes``
    is it broadcast, so the big side is never shuffled for it; beyond that the join is a plain shuffle join, which
    adaptive execution splits when one key (a very large file) is skewed.
    """
    row = F.octet_length(F.to_json(F.struct("*"))) + 16 * len(small.columns)
    size = small.agg(F.sum(row)).first()[0] or 0
    return big.join(F.broadcast(small) if size <= max_bytes else small, on, how)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over all cores when its scan yields fewer partitions.

    A large table already arrives in many splits and is left alone; a table
    stored in a few big row groups would otherwise leave most cores idle in
    the CPU-bound text parsing that follows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
