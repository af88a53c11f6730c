"""Ship this package to executors so that its Arrow functions run where it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import crewledger
from crewledger.sources.filesystem import resolve_hadoop_path
from crewledger.sources.workspace import new_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Add the package source to the executors' Python path, once per Spark application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    package_dir = Path(crewledger.__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        fs, path = resolve_hadoop_path(
            spark, f"{new_folder(spark, package_dir.name)}.zip"
        )
        stream = fs.create(path, False)
        try:
            stream.write(_zip_package(package_dir))
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
        _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
