"""Path operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

from __future__ import annotations

from pyspark.sql import SparkSession

_OWNER_MARKER = "_tallyhouse"
_HIDDEN_PREFIXES = ("_", ".")
_ASCII_ENCODINGS = ("ANSI_X3.4-1968", "US-ASCII")


class Location:
    """A file or directory path that may not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def hadoop(self) -> tuple:
        """Return the Hadoop FileSystem and Path for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def first_data_file(self) -> Location | None:
        """Return the first non-hidden entry, if any, without listing the entire directory."""
        file_system, path = self.hadoop()
        if file_system.exists(path):
            entries = file_system.listStatusIterator(path)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(_HIDDEN_PREFIXES):
                    return self / name
        return None

    def move_data_into(self, target: Location) -> None:
        """Move all non-hidden entries into `target`, which must not contain entries with the same names."""
        file_system, target_path = target.hadoop()
        for name in self.children():
            if not name.startswith(_HIDDEN_PREFIXES):
                file_system.mkdirs(target_path)
                if not file_system.rename(
                    (self / name).hadoop()[1], (target / name).hadoop()[1]
                ):
                    raise OSError(f"could not move {name} into {target.uri}")

    def arrow_uri(self) -> str:
        """Return the fully qualified URI that PyArrow uses to access this location on executors."""
        file_system, path = self.hadoop()
        scheme, _, rest = (
            file_system.makeQualified(path).toUri().toASCIIString().partition(":")
        )
        return f"{'s3' if scheme == 's3a' else scheme}:{rest}"

    def require_unicode_names(self) -> None:
        """Reject a local path if the JVM uses an ASCII locale, where listings silently omit non-ASCII names."""
        file_system, _ = self.hadoop()
        encoding = self.spark.sparkContext.getSystemProperty("sun.jnu.encoding")
        if file_system.getUri().getScheme() == "file" and encoding in _ASCII_ENCODINGS:
            raise ValueError(
                f"Spark can't list non-ASCII names in {self.uri}; start it with LC_ALL=C.UTF-8"
            )

    def touch(self) -> None:
        """Create an empty marker file and its parent directories if they do not exist."""
        file_system, path = self.hadoop()
        file_system.createNewFile(path)


def claim_output_dir(spark: SparkSession, uri: str) -> Location:
    """Mark and return an output directory, which must be new, empty or already owned by this library.

    Jobs overwrite their tables, so any other directory is rejected to prevent a mistyped path
    from destroying unrelated data.
    """
    output_dir = Location(spark, uri)
    marker = output_dir / _OWNER_MARKER
    if not marker.exists():
        if output_dir.children():
            raise FileExistsError(
                f"{uri} holds other data; choose a new or empty folder"
            )
        marker.touch()
    return output_dir
