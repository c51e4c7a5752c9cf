"""Exported entity names matched to the registered entities of their municipality, by the words they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM
from erario.functions.text import fold, repair_encoding

# Share of common words from which two names are taken for the same entity.
LEAST_SCORE = 0.3


def name_words(name: Column) -> Column:
    """Distinct runs of letters and digits of a name, without accents and in lower case, its encoding repaired."""
    return F.array_distinct(F.regexp_extract_all(fold(repair_encoding(name)), F.lit(r"([\p{L}\p{N}]+)"), 1))


def match_names(names: DataFrame, entities: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The entity with the best score for each exported name: (ibge_code, entidade, entity_id, nome, score).

    ``names`` holds distinct (ibge_code, entidade) and ``entities`` ibge_code, entity_id, code and name. Score: words in
    both names over words in either. Names meet through an index of the words within a municipality, so only pairs
    that share a word are looked at. Ties go to the lower code, then the lower entity_id. Names without a match are absent.
    """
    asked = names.withColumn("palavras", name_words(F.col("entidade")))
    asked = asked.select("ibge_code", "entidade", F.size("palavras").alias("n"), F.explode("palavras").alias("palavra"))
    known = entities.withColumn("palavras", name_words(F.col("name")))
    known = known.select("ibge_code", "entity_id", "code", F.col("name").alias("nome"), F.size("palavras").alias("m"), F.explode("palavras").alias("palavra"))
    shared = asked.join(known, ["ibge_code", "palavra"]).groupBy("ibge_code", "entidade", "entity_id", "code", "nome", "n", "m").count()
    scored = shared.withColumn("score", F.col("count") / (F.col("n") + F.col("m") - F.col("count"))).filter(F.col("score") >= least)
    best = scored.groupBy("ibge_code", "entidade").agg(F.min(F.struct((-F.col("score")).alias("neg"), "code", "entity_id", "nome", "score")).alias("b"))
    return best.select("ibge_code", "entidade", "b.entity_id", "b.nome", "b.score")


def entity_spending(fact: DataFrame, matches: DataFrame) -> DataFrame:
    """Committed, settled and paid per (municipality, registered entity, year); what matches none shares a NULL entity."""
    joined = fact.join(matches.select("ibge_code", "entidade", "entity_id", "nome"), ["ibge_code", "entidade"], "left")
    return joined.groupBy("ibge_code", "entity_id", "exercicio", "nome").agg(
        F.array_sort(F.collect_set("entidade")).alias("nomes_exportados"),
        *[
            F.sum(c).cast(MONEY_SUM).alias(name)
            for c, name in (("valor_empenhado", "empenhado"), ("valor_liquidado", "liquidado"), ("valor_pago", "pago"))
        ],
    ).select("ibge_code", "entity_id", "exercicio", "nome", "nomes_exportados", "empenhado", "liquidado", "pago")
