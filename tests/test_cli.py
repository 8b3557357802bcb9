import pytest

from starmart.cli import main
from starmart.model.source_tables import PRODUCT_UPDATES
from starmart.plans.audits.catalog import AUDITS
from starmart.sources.store import TableStore
from starmart.streaming.updates import open_current_products
from tests.small_shop import (
    line,
    order,
    payment_row,
    product_row,
    make_small_shop,
    update,
)
from tests.support import make_df, collect_sorted, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its exit status and output. `{0}` expands to `tmp_path`."""

    def run_command(command, *extra_args):
        status = main([*command.format(tmp_path).split(), *extra_args], spark)
        captured = capsys.readouterr()
        return status, captured.out + captured.err

    return run_command


def test_ingest_build_and_report_end_to_end(spark, tmp_path, run):
    payload = '{"item_id":"2","order_id":"1","product_id":"1","quantity":"3","unit_price":"1.50"}'
    record = dict(intake_id=1, target_table="order_items", payload=payload)
    tables = make_small_shop(
        payments=[payment_row(1), payment_row(2)],
        intake_rows=[record | dict(received_at=line(1)["recorded_at"])],
    )
    write_tables(tmp_path / "in", tables)
    load_args = "--source {0}/shop --warehouse {0}/star --first-payment-only"

    intake_args = "--intake {0}/in/intake_rows.parquet"
    assert (
        "accepted"
        in run(f"ingest {intake_args} --start-from {{0}}/in --warehouse {{0}}/shop")[1]
    )
    assert "14.50" in run(f"build {load_args} --day 2026-01-01")[1]
    assert "7.25" in run("report yearly_summary --warehouse {0}/star")[1]
    assert "Scan parquet" in run("report rollup_time --warehouse {0}/star --explain")[1]

    run(
        "sql --warehouse {0}/star --write-to {0}/out",
        "SELECT sum(quantity) n FROM fact_sales",
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == [(4,)]

    status, message = run(f"refresh {load_args} --no-feeds --day 2025-01-01")
    assert status == 1 and "already loaded for 2026-01-01" in message
    status, message = run(f"refresh {load_args} --day 2026-01-01")
    assert status == 1 and "has no table store_updates" in message
    assert run("reset --warehouse {0}/star")[0] == 0
    assert TableStore(spark, f"{tmp_path}/star").state("fact_sales").rows == 0


def test_warehouse_maintenance_query_and_audit_commands(spark, tmp_path, run):
    tables = make_small_shop(
        sales_orders=[order(1), order(2, "2025-03-01")],
        order_items=[line(1), line(2, 2, price="77.70", recorded="2025-03-01")],
        payments=[payment_row(1), payment_row(2, 2)],
        order_updates=[update(1, "2025-07-01", dict(order_id=1, status="returned"))],
    )
    write_tables(tmp_path / "in", tables)
    warehouse_args = "--warehouse {0}/star"
    load_args = "--source {0}/in --warehouse {0}/star"
    for command in (
        f"refresh {load_args} --day 2025-01-01",
        *(
            f"{subcommand} {warehouse_args}"
            for subcommand in ("cluster", "slice", "summarize")
        ),
        f"refresh {load_args} --day 2026-01-01",
        f"compact fact_sales_clustered {warehouse_args}",
    ):
        assert run(command)[0] == 0

    assert "fact_sales_sliced: 2 rows" in run(f"tables {warehouse_args}")[1]
    assert (
        "87.70"
        in run(f"sql {warehouse_args}", "SELECT sum(revenue) FROM monthly_summary")[1]
    )
    assert "77.70" in run(f"facts {warehouse_args} --order-id 2")[1]
    assert (
        "77.70"
        not in run(f"report yearly_summary {warehouse_args} --last-day 2024-12-31")[1]
    )
    assert "77.70" in run(f"forecast {warehouse_args} --year 2025 --store-id 1")[1]
    assert "87.70" in run(f"segment {warehouse_args} --day 2026-01-01")[1]
    assert "risk" in run("score --source {0}/in --year 2025")[1]
    audit_outputs = {
        name: run(f"inspect {name} {load_args} --day 2026-01-01")[1] for name in AUDITS
    }
    assert (
        "returned" in audit_outputs["stale_facts_audit"]
        and "87.70" in audit_outputs["load_reconciliation"]
    )

    assert run("arrange --source {0}/in --output {0}/arranged")[0] == 0
    assert (
        "77.70"
        in run(
            f"reload --source {{0}}/arranged {warehouse_args} --since-day 2025-02-01"
        )[1]
    )
    assert (
        run(
            f"merge {load_args} --intake {{0}}/in/intake_rows.parquet --day 2026-02-01"
        )[0]
        == 0
    )

    spark.sql(f"CREATE DATABASE listed_star LOCATION '{tmp_path}/database'")
    assert run(f"catalog {warehouse_args} --database listed_star --analyze")[0] == 0
    assert spark.table("listed_star.fact_sales").count() == 2


def test_stream_ingests_files_from_landing_directory(spark, tmp_path, run):
    write_tables(tmp_path / "in", make_small_shop())
    updates_df = make_df(
        spark,
        PRODUCT_UPDATES,
        [update(1, "2025-01-01", product_row(1, name="Renamed"))],
    )
    updates_df.write.parquet(f"{tmp_path}/landing/product_updates")
    assert (
        run(
            "stream products --landing {0}/landing --source {0}/in --warehouse {0}/live"
        )[0]
        == 0
    )
    current_products = open_current_products(TableStore(spark, f"{tmp_path}/live"))
    assert collect_sorted(current_products.read(), "name") == [("Renamed",)]


def test_missing_warehouse_reports_one_line_error(run):
    status, message = run("report yearly_summary --warehouse {0}/nowhere")
    assert status == 1 and message.strip().endswith("has no table fact_sales")
