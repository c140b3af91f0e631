from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables
from tillroll.session import BROADCAST_ROWS, GROUP_ROWS, build_session, session_settings

# Force the large-table code paths: disable broadcast joins and split groups into blocks.
LARGE_TABLE_CONF = {
    BROADCAST_ROWS: "0",
    GROUP_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving to expose time-zone-dependent behaviour."""
    return build_session(
        "tillroll tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
