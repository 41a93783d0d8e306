import shutil

import pytest

from loadlens import Lake, Landing, build_session
from loadlens.sources.landing import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import append_to_landing, get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Results must not depend on the session time zone, so run the tests at UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("loadlens tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(spark, tmp_path_factory):
    """Create a landing directory containing the sample tables plus the edge-case rows."""
    source_dir = get_sample_data_dir("sf0.01")
    sample_landing = Landing(spark, str(tmp_path_factory.mktemp("sample")))
    for name in SCHEMAS:
        append_to_landing(sample_landing, name, EDGE_CASE_ROWS[name])
        shutil.copyfile(
            source_dir / f"{name}.parquet", f"{sample_landing.path(name)}/0.parquet"
        )
    return sample_landing.folder


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
