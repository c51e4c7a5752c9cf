"""Writers: reruns are idempotent, chosen years are replaced and others untouched."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from erario.sinks.kpi_bundle import previews_and_counts, write_dataset, write_previews


def _fact(spark, rows):
    return spark.createDataFrame(rows, "exercicio int, entidade string, v int")


def test_small_folders_are_written_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="erario-kpi-") + "/kpi"
    want = [(f"91{m:05d}", 2015 + y, m * y) for m in range(8) for y in range(5)]
    write_dataset(spark.createDataFrame(want, "ibge_code string, ano int, pago int"), path)
    files = glob.glob(f"{path}/ibge_code=*/ano=*/part-*.csv")
    assert len(files) == len({os.path.dirname(f) for f in files}) == len(want)
    assert len({os.path.basename(f)[:10] for f in files}) > 1  # part-00000 and so on: the number of the task
    read = spark.read.schema("pago int, ibge_code string, ano int").option("header", "true").csv(path)
    assert sorted(tuple(r) for r in read.select("ibge_code", "ano", "pago").collect()) == want


def test_previews_of_a_municipality_year_share_a_file(spark):
    path = tempfile.mkdtemp(prefix="erario-previews-")
    total = spark.createDataFrame([("9100001", 2020, 3, 2, 1), ("9100002", 2020, 6, 5, 4)], "ibge_code string, ano int, empenhado int, liquidado int, pago int")
    kpis = {"execution_global": total, "execution_by_entity": total.withColumn("entidade", F.lit("Prefeitura"))}
    write_previews(previews_and_counts(kpis), path)
    files = sorted(glob.glob(f"{path}/ibge_code=*/ano=*/part-*.txt"))
    assert [f.split("/")[-3] for f in files] == ["ibge_code=9100001", "ibge_code=9100002"]
    with open(files[0]) as f:
        by_entity, by_year = map(json.loads, f)
    assert (by_entity["kpi"], by_entity["rows"]) == ("execution_by_entity", 1)
    assert by_year == {
        "kpi": "execution_global",
        "rows": 1,
        "cols": ["ano", "empenhado", "liquidado", "pago"],
        "sample": [{"ano": 2020, "empenhado": 3, "liquidado": 2, "pago": 1}],
    }
