"""Helpers for Spark session setup, checkpointing and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbflow.storage.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Use RocksDB for streaming state that would outgrow the heap. This does not affect results.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_CONF_LOCK = Lock()


def start_session(app_name: str = "kerbflow", web_ui: bool = False) -> SparkSession:
    """Get the active Spark session or create a new one."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .getOrCreate()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless another is configured.

    Streams copy the session config at startup, so the original config is restored on exit.
    """
    with _CONF_LOCK, ExitStack() as stack:
        for key, value in _ROCKSDB_STATE_CONF.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        if not (current_dir or "").startswith(f"{Folder(spark, configured_dir).path}/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
    return sc.getCheckpointDir()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and discard its shuffle files and plan statistics, for iterative jobs.

    With `checkpoint_dataframe` alone, Spark keeps shuffle files until garbage collection, which can
    fill the disks. It also keeps the size estimate, which multiplies with every join. After a dozen
    iterations the estimate has millions of digits and query planning takes minutes.
    """
    spark = rows.sparkSession
    checkpointed_jdf = checkpoint_dataframe(rows)._jdf
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    rdd = checkpointed_jdf.logicalPlan().rdd()
    schema = checkpointed_jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not queue behind large ones.

    Waits for all actions to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor(len(items) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
