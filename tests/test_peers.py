"""Spending per inhabitant against known answers."""

from __future__ import annotations

import random

from erario.operators.peers import function_spending_peers, similar_municipalities, spending_profiles
from erario.plans import kpis


def test_peers_with_known_answers(spark):
    # Invented municipalities: 1 and 2 have inhabitants, 3 has none on record.
    rows = [("1", "10 - Saúde", 60), ("1", "SaÃºde", 40), ("1", "99 - x", 5), ("1", None, 1), ("2", "SAUDE ", 30), ("3", "10", 7), ("2", "Ação – €", 2)]
    fact = spark.createDataFrame([(m, 2024, f, v) for m, f, v in rows], "ibge_code string, exercicio int, funcao string, valor_pago int")
    people = spark.createDataFrame([(1, "1", 10), (9, "1", 99), (2, "2", 30), (3, "3", None)], "muni_id long, ibge_code string, population int")
    functions = spark.createDataFrame([("10", "Saúde"), ("12", "Educação")], "code string, name string")
    got = {(r.ibge_code, r.codigo): (int(r.pago), r.por_habitante, r.mediana, r.razao) for r in function_spending_peers(fact, people, functions).collect()}
    assert got["1", "10"] == (100, 10.0, 5.5, 10 / 5.5)
    assert got["2", "10"] == (30, 1.0, 5.5, 1 / 5.5)
    assert got["3", "10"] == (7, None, 5.5, None)
    assert got["1", None][0] == 6 and got["2", None][0] == 2
    assert len(got) == 5


def test_peers_add_up_to_the_fact(spark, sf0001):
    total = kpis.function_spending_peers(spark, sf0001).agg({"pago": "sum"}).first()[0]
    assert total == kpis.execution_by_entity(spark, sf0001).agg({"pago": "sum"}).first()[0]


def test_neighbours_match_all_pairs(spark):
    rng = random.Random(3)
    paid = {str(100 + m): {f"{c:02}": rng.choice([-3, 0, 1, 1, 2, 8]) for c in rng.sample(range(1, 9), 4)} for m in range(40)}
    paid |= {"900": {"01": -5, "02": 0}, "901": {None: 7}, "902": {c: 10 * v for c, v in paid["100"].items()}}
    rows = [(m, 2024, c, v) for m, by in paid.items() for c, v in by.items()] + [("100", 2025, "01", 1)]
    profiles = spending_profiles(spark.createDataFrame(rows, "ibge_code string, exercicio int, codigo string, pago int"))
    shares = {}
    for m, by in paid.items():
        by = {c: max(v, 0) for c, v in by.items() if c}
        if sum(by.values()):
            shares[m] = {c: v / sum(by.values()) for c, v in by.items()}
    want = {}
    for m, own in shares.items():
        alike = [(-round(sum(min(own.get(c, 0), s) for c, s in sorted(by.items())), 6), n) for n, by in shares.items() if n != m]
        want |= {(m, 2024, i): (n, abs(s)) for i, (s, n) in enumerate(sorted(alike)[:5], 1)}
    for block_size in (1000, 7):
        got = similar_municipalities(profiles, 5, block_size).collect()
        assert {(r.ibge_code, r.exercicio, r.posicao): (r.vizinho, r.semelhanca) for r in got} == want
