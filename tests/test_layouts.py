"""Verify that table layouts enable data skipping by inspecting the written Parquet files."""

from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from starmart.plans.warehouse import layouts
from starmart.plans.warehouse.policy import BUILD_DAY
from starmart.plans.warehouse.selection import FactFilter, look_up_facts, select_facts
from starmart.plans.warehouse.star import StoredStar
from starmart.plans.warehouse.temporary import build_single_load_warehouse
from starmart.sources.layout import Layout, stage_with_layout
from starmart.sources.tables import SourceFolder
from tests.support import collect_sorted, count_scanned_rows, settings

MULTI_FILE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Parquet omits Bloom filters for fully dictionary-encoded columns. Disable dictionary encoding
# to mimic large tables, which exceed the dictionary size limit.
LARGE_TABLE_SETTINGS = {**MULTI_FILE_SETTINGS, "parquet.enable.dictionary": "false"}


@pytest.fixture(scope="module")
def laid_out(spark, sample_dir):
    store = build_single_load_warehouse(spark, sample_dir)
    sources = SourceFolder(spark, sample_dir)
    with settings(spark, LARGE_TABLE_SETTINGS):
        layouts.partition_facts_by_year(store, sources, BUILD_DAY)
        for name in layouts.FACT_COPY_LAYOUTS:
            layouts.update_fact_copy(store, name)
        layouts.cluster_order_tables(store, sources)
    return store


def get_table_folder(store, table_name):
    [folder] = store.folders(table_name)
    return Path(folder.removeprefix("file:"))


def values_in_file_order(folder, column):
    files = sorted(folder.glob("*.parquet"))
    return [
        v for file in files for v in pq.ParquetFile(file).read([column])[0].to_pylist()
    ]


@pytest.mark.parametrize("name", ["fact_sales_clustered", "fact_sales_sliced"])
def test_fact_copy_matches_fact_table(laid_out, name):
    facts_df = laid_out.read("fact_sales")
    assert collect_sorted(laid_out.read(name), *facts_df.columns) == collect_sorted(
        facts_df
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("fact_sales_clustered", "date_key"),
        ("sales_orders", "order_id"),
        ("order_items", "order_id"),
        ("payments", "order_id"),
    ],
)
def test_files_are_range_partitioned_and_sorted(laid_out, name, column):
    folder = get_table_folder(laid_out, name)
    assert len(list(folder.glob("*.parquet"))) == 8
    assert all(a <= b for a, b in pairwise(values_in_file_order(folder, column)))


def test_payment_method_partitions_are_sorted_by_store_key(laid_out):
    partition_dirs = list(
        get_table_folder(laid_out, "fact_sales_sliced").glob("payment_method_key=*")
    )
    assert len(partition_dirs) == 7
    for partition_dir in partition_dirs:
        store_keys = values_in_file_order(partition_dir, "store_key")
        assert store_keys == sorted(store_keys)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("fact_sales_partitioned", "sale_year"),
        ("fact_sales_sliced", "payment_method_key"),
    ],
)
def test_equality_filter_prunes_partitions(laid_out, name, column, capsys):
    laid_out.read(name).filter(f"{column} = 2").explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    [partition_filters] = [line for line in plan if "PartitionFilters" in line]
    assert column in partition_filters


def test_partitioned_facts_have_unique_keys(laid_out):
    facts_df = laid_out.read("fact_sales_partitioned")
    assert facts_df.select("sale_key").distinct().count() == facts_df.count()


def test_bloom_filter_excludes_files_without_the_value(spark, store):
    df = spark.range(40_000).selectExpr("id", "id * 7919 % 40000 AS scattered")
    with settings(spark, MULTI_FILE_SETTINGS):
        layout = Layout(("id",), bloom_filters=("scattered",))
        store.commit(stage_with_layout(store, "t", df, layout))
    probe = f"parquet_bloom_probe('{get_table_folder(store, 't')}/*.parquet', 'scattered', 20000::BIGINT)"
    excluded = duckdb.sql(f"SELECT bloom_filter_excludes FROM {probe}").fetchall()
    assert sorted(excluded) == [(False,)] + [(True,)] * 7


@pytest.mark.parametrize("column", ["order_id", "customer_key", "product_key"])
def test_point_lookup_on_clustered_facts_skips_most_rows(spark, laid_out, column):
    facts_df = laid_out.read("fact_sales")
    entity = column.partition("_")[0]
    least_frequent = facts_df.groupBy(column).count().orderBy("count", column).first()
    star = StoredStar(laid_out, facts_df.filter(f"{column} = {least_frequent[0]}"))
    [lookup_id] = star.facts(f"{entity}_id").first()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = select_facts(laid_out, FactFilter(**{f"{entity}_id": lookup_id}))
        assert len(result_df.collect()) == least_frequent["count"]
        assert 0 < count_scanned_rows(result_df) < facts_df.count() / 2
    assert (
        look_up_facts(laid_out, **{entity: [lookup_id, -1]}).count()
        == least_frequent["count"]
    )

    file_glob = f"{get_table_folder(laid_out, 'fact_sales_clustered')}/*.parquet"
    probe = (
        f"parquet_bloom_probe('{file_glob}', '{column}', {least_frequent[0]}::BIGINT)"
    )
    assert len(duckdb.sql(f"FROM {probe} WHERE bloom_filter_excludes").fetchall()) >= 4
