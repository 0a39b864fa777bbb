"""Versioned output directories whose tables are published atomically when a job succeeds.

Each run writes a new version under the output directory and, as its last step, adds a commit marker
to ``_published``. Readers resolve the latest marker. As a result, reruns never duplicate or mix
tables, an interrupted run leaves the previous version current, and earlier output is immutable.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskloom.sources import files

_MARKERS_DIR = "_published"


@contextmanager
def publication(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new version directory, then publish it on success or delete it on failure."""
    version = files.OwnedFolder(spark, output_dir)
    try:
        yield version.path
    except Exception:
        version.remove()
        raise
    files.publish_text(spark, files.join(output_dir, _MARKERS_DIR, version.name))


def get_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` itself if there is none."""
    markers = files.list_markers(spark, files.join(folder, _MARKERS_DIR))
    return files.join(folder, markers[-1]) if markers else folder
