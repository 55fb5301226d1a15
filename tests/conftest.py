import pickle
import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

from rinkcast import build_session
from tests import rough_league

_LOAD_WITHOUT_PACKAGE = """
import pickle, sys
import pyspark.core.broadcast
pyspark.core.broadcast._from_id = int
sys.modules["rinkcast"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="session")
def bare_executors():
    """Record serialized tasks and verify at teardown that they unpickle without the package."""
    tasks = {}
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_record(serializer, command):
        task = original_dumps(serializer, command)
        if b"tests." not in task and len(task) < 1 << 20:
            tasks[len(task)] = task
        return task

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
        yield
    payload = pickle.dumps(list(tasks.values()))
    subprocess.run(
        [sys.executable, "-c", _LOAD_WITHOUT_PACKAGE], input=payload, check=True
    )


@pytest.fixture(scope="session")
def spark(bare_executors):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tune the JVM for thousands of tiny jobs, with many classes and short-lived objects.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn1g -XX:MetaspaceSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Write all input tables for a small league with dirty but schema-valid data."""
    return rough_league.write(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing and auto broadcast so small inputs use all shuffle partitions."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
