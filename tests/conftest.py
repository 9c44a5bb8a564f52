from __future__ import annotations

from contextlib import contextmanager

import pytest

from tests.awkward import generate_edge_case_tables
from tests.shop import write_delivery
from tests.support import CLUSTER_LIKE_CONF, get_sample_data_dir, write_dataset
from tillhouse.plans.reload import reload_folder
from tillhouse.schema import TABLES
from tillhouse.session import build_session, override_settings
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, so the JVM's optimising compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with override_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request):
    """Return each dataset directory in turn, using cluster-like settings for the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with all five tables empty."""
    empty_warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    empty_warehouse.create_tables()
    return empty_warehouse


@pytest.fixture(scope="session")
def tiny_shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    seed_warehouse = Warehouse(spark, str(data_dir / "warehouse"))
    reload_folder(write_delivery(data_dir / "delivery"), seed_warehouse)
    for table, df in seed_warehouse.snapshot().shop_tables().items():
        df.write.parquet(str(data_dir / table.name))
    return data_dir


@pytest.fixture
def shop(warehouse, tiny_shop):
    """Return a warehouse seeded with the `tiny_shop` dataset."""
    with warehouse.change() as transaction:
        for table in TABLES:
            transaction.create(table.name, table.schema, str(tiny_shop / table.name))
    return warehouse


@pytest.fixture
def crash(monkeypatch):
    """Provide `crash(n)`, a context manager that fails a job just before or after its n-th commit."""
    original_publish = HadoopPath.publish_text

    @contextmanager
    def simulate_crash(publication: int = 1, after: bool = False):
        pointer_paths = []

        def failing_publish(path: HadoopPath, text: str) -> None:
            if "/_pointers/" in str(path):
                pointer_paths.append(path)
            should_fail = (
                len(pointer_paths) == publication and pointer_paths[-1] is path
            )
            if after or not should_fail:
                original_publish(path, text)
            if should_fail:
                raise InterruptedError("simulated crash")

        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="simulated crash"
        ):
            patcher.setattr(HadoopPath, "publish_text", failing_publish)
            yield

    return simulate_crash
