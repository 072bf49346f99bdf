import pytest

from roadlake.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from roadlake.session import build_session
from roadlake.workspace import clear_scratch
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.helpers import with_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that allows two attempts per task, to mimic retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data fallbacks by disabling broadcast joins and setting the per-task row limit to three."""
    limits = {
        BROADCAST_LIMIT_SETTING: "0",
        ROWS_PER_TASK_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, limits):
        yield
