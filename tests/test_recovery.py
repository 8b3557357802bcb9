"""Tests for the writes a restarted refresh repeats and the control totals that verify it."""

from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from starmart.plans.warehouse.jobs import warehouse_restart
from starmart.sources.store import TableStore
from tests.small_shop import day, line, payment_row, make_small_shop
from tests.support import collect_sorted, write_tables

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_distinct_line_and_version_counts_avoid_expand(spark, tmp_path, capsys):
    source_tables = make_small_shop(
        order_items=[line(63, price="0.01"), line(64, price="0.02")],
        payments=[payment_row(1), payment_row(2)],
    )
    totals_df = warehouse_restart(spark, write_tables(tmp_path, source_tables))
    assert collect_sorted(totals_df) == [
        (day("2024-01-01"), 2024, 4, 2, 1, Decimal("0.06"), Decimal("-15.94"))
    ]
    totals_df.explain()
    assert "Expand" not in capsys.readouterr().out


def test_routed_write_enables_concurrent_writers_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    writer_limits = []
    original_write = DataFrameWriter.parquet
    session.conf.unset(MAX_WRITERS_SETTING)

    def spy_write(writer, path):
        writer_limits.append(int(session.conf.get(MAX_WRITERS_SETTING)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    route = when(col("id") % 3 == 0, "few").otherwise("many")
    store = TableStore(session, str(tmp_path))
    columns_by_table = {"few": ["id"], "many": ["id"]}
    assert [
        change.rows
        for change in store.stage_routed(session.range(9), route, columns_by_table)
    ] == [3, 6]
    assert writer_limits[0] > len(columns_by_table)
    assert session.conf.get(MAX_WRITERS_SETTING, None) is None
