import uuid

import pytest

from starmart.errors import CatalogConflictError
from starmart.sources.catalog import publish_table
from starmart.sources.store import TableStore
from tests.support import collect_sorted, settings


@pytest.fixture
def database(spark, tmp_path):
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/database'")
    return name


def test_published_table_reflects_appends_and_overwrites(spark, tmp_path, database):
    store = TableStore(spark, f"{tmp_path}/the shop's store")
    steps = [
        (store.stage("t", spark.range(2)), [0, 1]),
        (store.stage("t", spark.range(5, 6)).appended(), [0, 1, 5]),
        (store.stage("t", spark.range(9, 10)), [9]),
        (store.stage("t", spark.range(0)), []),
    ]
    for change, expected in steps:
        store.commit(change)
        publish_table(store, "t", database)
        assert [
            value for (value,) in collect_sorted(spark.table(f"{database}.t"), "id")
        ] == expected
    assert store.reopened(2).read("t").count() == 3


def test_optimizer_uses_computed_table_statistics(spark, store, database, capsys):
    store.commit(store.stage("t", spark.range(900).selectExpr("id", "id % 3 AS kind")))
    publish_table(store, "t", database, analyze=True)
    with settings(spark, {"spark.sql.cbo.enabled": "true"}):
        spark.table(f"{database}.t").filter("kind = 1").explain("cost")
    assert "rowCount=300" in capsys.readouterr().out


def test_publish_does_not_overwrite_table_it_does_not_own(spark, store, database):
    spark.range(3).write.saveAsTable(f"{database}.t")
    store.commit(store.stage("t", spark.range(1)))
    with pytest.raises(CatalogConflictError):
        publish_table(store, "t", database)
    assert spark.table(f"{database}.t").count() == 3
