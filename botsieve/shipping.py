"""Distribute the library to executors so their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from botsieve.session import new_folder_path
from botsieve.sources.folders import Folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "botsieve-sources.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors via the shared folder, once per application.

    Skipped if the library was loaded from an archive, since ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        folder = Folder(spark, new_folder_path(spark, "library"))
        folder.write_file(_ARCHIVE_NAME, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
