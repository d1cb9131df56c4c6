"""Session helpers: a local session for tests and tools, and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

PROCESSED_DB = "processed"
PRESENTATION_DB = "presentation"


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None, app_name: str = "wellspring") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Streaming checkpoints and incremental stores live below it. When the session
    names none, a folder below the warehouse is registered so local runs work.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder (registered first when the session names none)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def layer_locations(spark: SparkSession) -> tuple[str, str]:
    """Folders of the processed and presentation layers.

    ``wellspring.layers.dir`` names their parent; otherwise the session's warehouse is used.
    """
    base = spark.conf.get("wellspring.layers.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    base = base.rstrip("/")
    return f"{base}/processed", f"{base}/presentation"


def table_path(root: str, name: str) -> str:
    """Path of a landed Parquet table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
