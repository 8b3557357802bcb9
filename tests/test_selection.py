"""Tests for incrementally maintained fact table copies and the filtered queries they serve."""

from datetime import date

import pytest

from starmart.plans.warehouse import layouts
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.lifecycle import load_dimensions, load_facts, refresh
from starmart.plans.warehouse.policy import BUILD_DAY, YEARLY_LOAD_DAYS
from starmart.plans.warehouse.rekey import rebuild_customer_versions, rekey_customers
from starmart.plans.warehouse.selection import FactFilter, select_facts
from starmart.plans.warehouse.star import StoredStar
from starmart.sources.maintenance import compact
from starmart.sources.store import TableStore
from starmart.sources.tables import SourceFolder
from tests.small_shop import line, order, payment_row, make_small_sources
from tests.support import collect_sorted

CLUSTERED, SLICED = layouts.FACT_COPY_LAYOUTS


@pytest.fixture(scope="module")
def grown(spark, awkward_dir):
    """Return a store whose fact copies include the first two loads but not the third."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, awkward_dir)
    first_day, second_day, third_day = YEARLY_LOAD_DAYS
    refresh(store, sources, [first_day])
    for name in layouts.FACT_COPY_LAYOUTS:
        layouts.update_fact_copy(store, name)
    refresh(store, sources, [second_day])
    load_dimensions(store, SourceSnapshot(sources, third_day), third_day)
    load_facts(store, SourceSnapshot(sources, third_day), third_day)
    return store


@pytest.mark.parametrize("name", layouts.FACT_COPY_LAYOUTS)
def test_refresh_appends_only_new_facts_to_copy(grown, name):
    expected_df = grown.read("fact_sales").filter(f"load_date < '{BUILD_DAY}'")
    assert len(grown.folders(name)) == 2
    assert collect_sorted(grown.read(name), *expected_df.columns) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize(
    ("selection", "condition", "copy"),
    [
        (FactFilter(customer_id=1), "customer_id = 1", CLUSTERED),
        (
            FactFilter(product_id=1, store_id=1),
            "product_id = 1 AND store_id = 1",
            CLUSTERED,
        ),
        (FactFilter(method_code="blik"), "method_code = 'blik'", SLICED),
        (FactFilter(date(2024, 1, 1), date(2024, 12, 31)), "year = 2024", CLUSTERED),
    ],
)
def test_select_facts_matches_full_scan(grown, selection, condition, copy):
    columns = "sale_key", "year", "customer_id", "product_id", "store_id", "method_code"
    expected = collect_sorted(
        StoredStar(grown).facts(*columns).filter(condition), "sale_key"
    )
    selected_df = select_facts(grown, selection)
    assert expected and collect_sorted(selected_df, "sale_key") == expected
    assert any(f"/{copy}/" in path for path in selected_df.inputFiles())


def test_filters_are_pushed_down_and_unknown_id_returns_no_rows(grown, capsys):
    select_facts(grown, FactFilter(first_day=date(2024, 2, 29), order_id=5)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(date_key,20240229)" in plan
        and "EqualTo(order_id,5)" in plan
    )
    assert select_facts(grown, FactFilter(customer_id=404)).isEmpty()


def test_copies_stay_partitioned_after_compaction_and_are_rebuilt_after_rekey(
    spark, store
):
    sources = make_small_sources(
        spark, order_items=[line(1), line(2, recorded="2025-06-01")]
    )
    refresh(store, sources, [date(2025, 1, 1)])
    layouts.update_fact_copy(store, SLICED)
    refresh(store, sources, [BUILD_DAY])
    compact(store, SLICED, layouts.LAYOUTS[SLICED])
    assert len(store.folders(SLICED)) == 1
    assert all(
        "/payment_method_key=" in path for path in store.read(SLICED).inputFiles()
    )

    rekey_customers(store, rebuild_customer_versions(sources, BUILD_DAY))
    facts_df = store.read("fact_sales")
    assert collect_sorted(
        select_facts(store, FactFilter(store_id=1))
    ) == collect_sorted(facts_df)
    refresh(store, sources, [BUILD_DAY])
    assert collect_sorted(store.read(SLICED), *facts_df.columns) == collect_sorted(
        facts_df
    )


def test_year_partitioning_loads_each_line_once_with_stable_key(spark, store):
    sources = make_small_sources(
        spark,
        sales_orders=[order(1, "2017-05-05"), order(2, "2031-05-05")],
        order_items=[line(1), line(2, 2, recorded="2025-06-01")],
        payments=[payment_row(1), payment_row(2, 2)],
    )
    load_dimensions(store, sources, BUILD_DAY)
    snapshots = []
    for day in (date(2025, 1, 1), BUILD_DAY, BUILD_DAY):
        layouts.partition_facts_by_year(store, SourceSnapshot(sources, day), day)
        partitioned_df = store.read("fact_sales_partitioned")
        snapshots.append(
            collect_sorted(partitioned_df, "item_id", "range_name", "sale_key")
        )
    assert snapshots[0] == snapshots[1][:1] and snapshots[1] == snapshots[2]
    assert [row[:2] for row in snapshots[2]] == [(1, "p2018"), (2, "p_future")]
    assert snapshots[2][0][2] != snapshots[2][1][2]
