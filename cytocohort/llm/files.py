"""Files that tasks write and read in the cluster's shared folder."""

from __future__ import annotations

import sys

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shared(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path there: local, HDFS, S3 or another that Arrow knows."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)
