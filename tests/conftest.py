import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.support import write_source
from touchpoint.lake import Lake
from touchpoint.session import build_session
from touchpoint.sources.folder import Folder

# This zone has a DST gap from 02:00 to 03:00 on 9 March 2025, within the synthetic data's date
# range. Any job that applies a time zone conversion to a wall-clock time therefore fails its tests.
TIME_ZONE = "America/New_York"

# The suite runs thousands of tiny jobs, so fast JIT compilation matters more than optimized code.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={TIME_ZONE} {FAST_STARTUP_JVM_OPTIONS}",
            "spark.sql.session.timeZone": TIME_ZONE,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "store"))


@pytest.fixture
def lake(spark, awkward_source, store) -> Lake:
    """Return a lake over the edge-case source tables, with an empty store."""
    return Lake.open(spark, awkward_source, store.path)


@pytest.fixture
def lake_of(spark, tmp_path_factory, store):
    """Return a factory that builds lakes from raw rows. All lakes share the test's store."""

    def make_lake(**tables) -> Lake:
        return Lake.open(
            spark, write_source(tmp_path_factory.mktemp("raw"), **tables), store.path
        )

    return make_lake


@pytest.fixture
def plans_of_writes(monkeypatch, capsys):
    """Record writes and return a function that looks up their physical plans by path suffix."""
    writes = []

    def spy_on(write_method):
        def record_write(writer, path, **options):
            writes.append((path, writer._df))
            write_method(writer, path, **options)

        return record_write

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return lambda suffix: [
        capture_plan(df) for path, df in writes if path.endswith(suffix)
    ]
