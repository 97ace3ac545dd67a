import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "platform_orders",
    "bank_movements",
    "payment_rows",
    "category_catalog",
    "branch_catalog",
    "treasury_calendar",
    "ledger_accounts",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) or the folder of odd rows next to them."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("payrecon-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payrecon-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="payrecon-test-")
