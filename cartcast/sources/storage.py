"""Path operations and atomic publishing on any file system that Spark can access."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from cartcast.errors import PublishError


class Location:
    """A file or folder accessed through the Hadoop FileSystem API.

    Outputs are written under `_staging/` and then renamed into place. Like Structured
    Streaming's checkpoints, this needs a file system that renames folders atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.path.rpartition("/")[0] or ".")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def children(
        self, glob: str = "[^_.]*", last: int | None = None
    ) -> list["Location"]:
        """List entries matching `glob` (non-hidden by default) in name order, or the `last` N."""
        return list(self.each_child(glob, last))

    def each_child(
        self, glob: str = "[^_.]*", last: int | None = None
    ) -> Iterator["Location"]:
        """Iterate lazily over `children`, for callers that may stop early."""
        statuses = self._file_system.globStatus((self / glob)._hadoop_path) or []
        indices = range(len(statuses))[-last:] if last else range(len(statuses))
        return (self / statuses[index].getPath().getName() for index in indices)

    def parquet_columns(self) -> list[str]:
        """Return a Parquet table's column names. A single file does not trigger a Spark job."""
        if not self.is_file():
            return self.spark.read.parquet(self.path).columns
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._configuration, self._hadoop_path)
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def head(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` bytes of a file, decompressing it if needed."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._configuration).getCodec(self._hadoop_path)
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )

    def read_json(self) -> Any:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_text(self, content: str) -> None:
        """Create a small file; an existing one is never overwritten."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(content.encode())

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, allow_nan=False) + "\n")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def delete(self) -> None:
        """Delete the path recursively. Use only for scratch data created by this run."""
        self._file_system.delete(self._hadoop_path, True)

    def delete_on_exit(self) -> None:
        """Delete the path on application exit. Use only for scratch data created by this run."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def staging_area(self) -> "Location":
        """Return a unique staging path inside this folder, hidden from its readers."""
        return self / "_staging" / uuid.uuid4().hex

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist yet."""
        if target.exists():
            raise PublishError(f"{target} exists and is never overwritten")
        # If the target folder was created concurrently, the rename moves the source inside it.
        renamed = self._file_system.rename(self._hadoop_path, target._hadoop_path)
        if not renamed or (target / self.name).exists():
            raise PublishError(f"{target} could not be published")

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a hidden staging path and rename it to this path if the block succeeds."""
        staging = self.parent.staging_area()
        yield staging
        staging.move_to(self)

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _configuration(self) -> Any:
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self._configuration)
