import os

import pytest
from pyspark.sql import DataFrameWriter

from starmart.session import create_session
from starmart.sources.store import TableStore
from tests.awkward_shop import generate_edge_case_shop, generate_skewed_shop
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks, as a cluster would."""
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = create_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_shop())


@pytest.fixture(scope="session")
def lopsided_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("lopsided"), generate_skewed_shop())


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Create a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a function that lists the physical plans of all writes so far to a stored table."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        capsys.readouterr()
        writer._df.explain()
        plans.append((path, capsys.readouterr().out))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda table: [plan for path, plan in plans if f"/tables/{table}/" in path]
