"""Makes this package importable where Python functions of a query run."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once for each application, so that they need not install it."""
    context = spark.sparkContext
    if context.applicationId in _sent_to:
        return
    path = Path(tempfile.mkdtemp(prefix="sockmetrics-code-")) / f"{_PACKAGE.name}.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(_PACKAGE.rglob("*.py")):
            archive.write(file, file.relative_to(_PACKAGE.parent))
    context.addPyFile(str(path))
    _sent_to.add(context.applicationId)
