"""Test interrupted, repeated and failed publishing, and the view's join on a skewed area key."""

from __future__ import annotations

import itertools
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id
from riskmesh.plans import publishing
from riskmesh.sources import catalog
from tests.support import setting


def make_scored_tables(spark, risk_expr: str, rows: int = 40):
    """Build a synthetic dossier with 90% of its rows in one area, and its per-area aggregates."""
    dossier = spark.range(rows, numPartitions=2).selectExpr(
        "string(id) AS dossier_id",
        "id % 2 = 0 AS is_forecast",
        "date'2019-12-30' + int(id % 3) AS dataocorrencia",
        "'A' AS cidade",
        "if(id % 10 = 0, string(id), 'CROWDED') AS bairro",
        *(f"1D AS {name}" for name in ("latitude", "longitude", "label_peso_risco")),
        "'NOITE_GERAL' AS feat_contexto_critico",
        f"double({risk_expr}) AS risco_predito_ia",
    )
    aggregates = count("*").alias("dossier_rows"), lit(0.5).alias("shap_cell")
    return dossier, dossier.groupBy("cidade", "bairro").agg(*aggregates)


def make_cell_scores(spark, score: float, **overrides: str):
    values = ["a98000002000000", "NOITE", "2026-06-15", "A", "B", score]
    columns = dict(zip(publishing.CELL_SCORE_COLUMNS, values)) | overrides
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in columns.items())
    )


def crash_after(num_calls: int, function):
    call_counter = itertools.count(1)

    def wrapper(*args):
        function(*args)
        if next(call_counter) == num_calls:
            raise InterruptedError("made-up crash")

    return wrapper


def test_view_stays_consistent_when_publishing_is_interrupted(spark, lake, monkeypatch):
    def publish(risk_expr: str) -> None:
        publishing.publish_report(
            *make_scored_tables(spark, risk_expr), lake, "stopped"
        )

    def count_rows_by_risk() -> list[tuple]:
        return (
            spark.table("stopped.risk_report")
            .groupBy("risco_predito_ia")
            .count()
            .collect()
        )

    publish("0")
    for dropped_tables in (1, 4, 6, 10, 13, 15):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                catalog, "drop_table", crash_after(dropped_tables, catalog.drop_table)
            )
            for _ in range(2):
                publish(str(dropped_tables))
        assert [num_rows for _, num_rows in count_rows_by_risk()] == [40]
    with pytest.raises(Exception, match="made-up"):
        publish("if(id < 30, 99, raise_error('made-up crash'))")
    ((risk, num_rows),) = count_rows_by_risk()
    assert risk != 99 and num_rows == 40

    publish("7")
    assert count_rows_by_risk() == [(7, 40)]
    assert (
        sum(not table.isTemporary for table in spark.catalog.listTables("stopped")) == 4
    )
    assert len(list(Path(lake.path(publishing.PUBLISHED)).iterdir())) == 2


def test_view_balances_skewed_area_and_prunes_year_partitions(
    spark, lake, no_broadcast, capsys
):
    with setting(spark, "spark.sql.shuffle.partitions", "64"):
        view = publishing.publish_report(
            *make_scored_tables(spark, "1", rows=20_000), lake, "crowded"
        )
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            partition_sizes = dict(
                view.groupBy(spark_partition_id()).agg(count("shap_cell")).collect()
            )
    assert (
        sum(partition_sizes.values()) == 20_000
        and max(partition_sizes.values()) < 2 * 20_000 / 64
    )
    assert dict(view.groupBy("ano").count().collect()) == {None: 13_334, 2020: 6_666}
    view.filter("is_forecast AND ano = 2020").explain("formatted")
    (partition_filters,) = re.findall("PartitionFilters: .*", capsys.readouterr().out)
    assert "is_forecast" in partition_filters and "= 2020" in partition_filters


def test_view_uses_shuffled_hash_join_without_sorting(
    spark, lake, no_broadcast, capsys
):
    view = publishing.publish_report(*make_scored_tables(spark, "1"), lake, "hashed")
    view.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert [row.shap_cell for row in view.collect()] == [0.5] * 40


def test_cell_scores_are_exact_without_decimal_arithmetic(spark, capsys):
    dossier, _ = make_scored_tables(spark, "(50 + id) / 100", rows=951)
    key_exprs = (
        "'a' AS cell",
        "'NOITE' AS sazon_periodo",
        "date'2026-06-15' AS dataocorrencia",
    )
    dossier = dossier.drop("dataocorrencia").selectExpr("*", *key_exprs)
    scores = publishing.cell_scores(
        dossier, spark.sql("SELECT 'a' cell, 'A' cidade, 'B' bairro")
    )
    scores.explain()
    assert "decimal" not in capsys.readouterr().out
    assert scores.first().score_risco_final == sum(range(50, 1001, 2)) / 100 / 476


def test_alert_board_impact_is_exact_without_decimal_arithmetic(spark, capsys):
    dossier, _ = make_scored_tables(spark, "(50 + id div 6) / 100", rows=951 * 6)
    board = publishing.alert_board(
        dossier.drop("bairro").selectExpr(
            "*",
            "dossier_id cell",
            "string(risco_predito_ia) bairro",
            "'DIA_UTIL' feat_tipo_dia",
        )
    )
    board.explain()
    assert "decimal" not in capsys.readouterr().out
    expected = {
        cents / 100: 3 * ((cents**2 + 500) // 1000) / 100 for cents in range(50, 1001)
    }
    assert dict(board.select("max_risk", "impact").collect()) == expected
