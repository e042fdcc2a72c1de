import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shortfall.jobs import JOBS
from shortfall.runtime import session_builder
from tests.awkward_data import generate_edge_case_tables
from tests.support import get_physical_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC time zone on purpose: results must not depend on the session time zone.
    session = (
        session_builder("shortfall-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Toronto")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="class")
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="class")
def scalable_plans_only(spark):
    """Fail any action whose physical plan contains a Cartesian product, nested loop join or Python UDF."""
    dataframe_cls = type(spark.range(1))

    def with_plan_check(action):
        def wrapper(df):
            assert not re.findall(
                "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
                get_physical_plan(df),
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        yield


@pytest.fixture(scope="class")
def job_results(spark, request, folder):
    """Run jobs on ``folder`` and yield their futures, keyed by the ``name`` parameter of the class's selected tests.

    Query planning dominates the runtime on small tables, so the jobs run concurrently.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
