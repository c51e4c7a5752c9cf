"""Audited staging: row fingerprints, first-seen rule and incremental batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.amounts import plain_text
from erario.functions.hashing import fingerprint
from erario.operators.joins import join_small, materialize
from erario.sources.expense_exports import AMOUNT_FIELDS

# Columns hashed into an expense row's fingerprint, in order.
EXPENSE_HASH_COLUMNS = ("tipo", "ibge_code", "ano", "entidade", "orgao", "unidade", "funcao", *AMOUNT_FIELDS)

# Columns hashed into a revenue staging row's fingerprint, in order.
REVENUE_HASH_COLUMNS = (
    "ibge_code",
    "ano",
    "codigo",
    "especificacao",
    "subitem",
    "previsao",
    "arrecadacao",
    "para_mais",
    "para_menos",
)

_REVENUE_AMOUNTS = ("previsao", "arrecadacao", "para_mais", "para_menos")

STAGING_SCHEMA = (
    "id_linha_hash string, file_path string, line_no int, ibge_code string, tipo string, ano int, entidade string, "
    "orgao string, unidade string, funcao string, bruto decimal(18,2), estornado decimal(18,2), reversao decimal(18,2), "
    "restos decimal(18,2), estornado_restos decimal(18,2), liquido decimal(18,2), dt_extracao timestamp"
)

STAGING_COLUMNS = ("id_linha_hash", "file_path", "line_no", "ibge_code", "tipo", "ano", "entidade", "orgao", "unidade", "funcao", *AMOUNT_FIELDS, "dt_extracao")


def expense_hash() -> F.Column:
    """Fingerprint of an expense row; amounts as plain two-decimal text."""
    return fingerprint(*[plain_text(F.col(c)) if c in AMOUNT_FIELDS else F.col(c) for c in EXPENSE_HASH_COLUMNS])


def revenue_hash() -> F.Column:
    """Fingerprint of a revenue staging row; amounts as plain two-decimal text."""
    return fingerprint(*[plain_text(F.col(c)) if c in _REVENUE_AMOUNTS else F.col(c) for c in REVENUE_HASH_COLUMNS])


def fingerprint_rows(rows: DataFrame) -> DataFrame:
    """Expense rows with their ``id_linha_hash``."""
    return rows.withColumn("id_linha_hash", expense_hash())


def first_seen(hashed: DataFrame) -> DataFrame:
    """Keep rows unless their hash already occurs in a file with a smaller path.

    Equivalent to loading the files one batch each in ascending path order
    and appending only unseen hashes; repeats inside one file are all kept.
    The earliest path per hash is found with a partial (map-side) aggregate,
    then rows are kept by a semi join on (hash, path), which adaptive
    execution splits if one pair is very large.
    """
    first = hashed.groupBy("id_linha_hash").agg(F.min("file_path").alias("file_path"))
    return hashed.join(first, ["id_linha_hash", "file_path"], "left_semi")


def staging_rows(hashed: DataFrame) -> DataFrame:
    """Audited expense staging: first-seen rows with hash and load time.

    ``hashed`` is read twice, for the first file of each hash and for the rows themselves, so it should be stored.
    """
    kept = first_seen(hashed)
    return kept.withColumn("dt_extracao", F.current_timestamp()).select(*STAGING_COLUMNS)


def stored_places(batch: DataFrame, staging: DataFrame) -> DataFrame:
    """Fingerprints of a batch that staging holds, with the files that hold them there.

    The batch's fingerprints go to where staging lies, so a small batch never shuffles the stored rows.
    """
    asked = materialize(batch.select("id_linha_hash").distinct())
    return join_small(staging.select("id_linha_hash", "file_path"), asked, "id_linha_hash", "left_semi").distinct()


def new_rows_only(batch: DataFrame, staging: DataFrame) -> DataFrame:
    """Rows of a new batch whose hash is not in staging; repeats inside the batch are kept."""
    batch = materialize(batch)
    return batch.join(stored_places(batch, staging), "id_linha_hash", "left_anti")


def merge_batch(batch: DataFrame, staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a stored batch of new files changes in staging, so that it is as if all files had been loaded together.

    Returned are the rows to add, and the fingerprints and files of stored rows that must go because a new file with a
    smaller path holds them too. A batch that was merged before changes nothing.
    """
    place = ["id_linha_hash", "file_path"]
    stored = materialize(stored_places(batch, staging))
    first = materialize(stored.union(batch.select(*place)).groupBy("id_linha_hash").agg(F.min("file_path").alias("file_path")))
    added = batch.join(first, place, "left_semi").join(stored, place, "left_anti")
    return added.withColumn("dt_extracao", F.current_timestamp()).select(*STAGING_COLUMNS), stored.join(first, place, "left_anti")
