"""Make this package importable on Python workers without installing it."""

from __future__ import annotations

import io
import os
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pitchpace.filesystem import SharedPath
from pitchpace.scratch import new_shared_folder
from pitchpace.session import is_local

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors through the shared directory, once per application.

    In local mode, add its location to the workers' ``PYTHONPATH`` instead.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    if sc.applicationId in _shipped_app_ids:
        return
    if is_local(sc.master):
        paths = [str(package_dir.parent), sc.environment.get("PYTHONPATH")]
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    else:
        zip_path = SharedPath(
            spark, f"{new_shared_folder(spark, package_dir.name)}.zip"
        )
        zip_path.write_bytes(_zip_package(package_dir))
        sc.addPyFile(zip_path.uri())
    _shipped_app_ids.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
