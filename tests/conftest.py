import json
import os
import re
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest

from nightsky.session import build_session
from nightsky.sources.catalog import Catalog


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Fail any test whose query plan contains an implicit Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def activity(spark, tmp_path_factory):
    """Return a context manager that captures Spark metrics (`jobs`, `rows_read`, etc.) for a block.

    The metrics are populated on exit, from an event log that covers only that block.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    @contextmanager
    def capture_metrics():
        metrics = SimpleNamespace()
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(map(json.loads, (log_dir / "block").read_bytes().splitlines()))
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        metrics.jobs = sum(
            event["Event"] == "SparkListenerJobStart" for event in events
        )
        metrics.rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
        metrics.rows_shuffled = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        metrics.bytes_shuffled = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )
        metrics.result_bytes = sum(task["Result Size"] for task in tasks)
        metrics.python_batch_bytes = {
            int(
                event["modifiedConfigs"].get(
                    "spark.sql.execution.arrow.maxBytesPerBatch", 0
                )
            )
            for event in events
            if "modifiedConfigs" in event
            and re.search(
                "ArrowEvalPython|MapInArrow", event["physicalPlanDescription"]
            )
        }

    return capture_metrics
