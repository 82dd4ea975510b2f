"""Small JSON metadata files that track a job's progress alongside its tables, on any file system Spark supports."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from tiercast.runtime import hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def read_metadata(spark: SparkSession, path: str) -> object:
    """Read a JSON file written by ``write_metadata``."""
    file_system, location = hadoop_path(spark, path)
    with closing(file_system.open(location)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_metadata(spark: SparkSession, path: str, metadata: object) -> None:
    """Create a metadata file by writing and renaming a temporary file, so readers never see a partial write."""
    file_system, temp_path = hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(json.dumps(metadata).encode())
    if exists(spark, path) or not file_system.rename(
        temp_path, hadoop_path(spark, path)[1]
    ):
        raise FileExistsError(f"Another writer has created {path}.")
