"""Default SparkSession setup. The jobs also run in any other classic (non-Connect) session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming queries keep per-customer state, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A daily run generates several hundred classes; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression more than doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Precedence: ``overrides``, then cluster config, then ``DEFAULT_SPARK_CONF``."""
    conf = SparkConf().setAll(list((overrides or {}).items()))
    if master:
        conf.setMaster(master)
    SparkContext._ensure_initialized(conf=conf)
    cluster_conf = SparkConf()
    for key, value in {"spark.app.name": "holdfast", **DEFAULT_SPARK_CONF}.items():
        if not cluster_conf.contains(key):
            conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
