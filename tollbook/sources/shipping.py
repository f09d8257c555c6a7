"""Distribute the package to the executors for the few steps that run Python on them."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tollbook.sources.location import Location
from tollbook.sources.scratch import session_folder

_PACKAGE = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make tollbook importable on the executors, unless it was loaded from a `--py-files` archive."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        target = (
            Location(spark, session_folder(spark, "library")) / "tollbook-modules.zip"
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _shipped_contexts.add(spark.sparkContext)
