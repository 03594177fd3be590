"""File operations on any Hadoop-compatible file system available to the Spark session."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer options that create the success marker even if the cluster disables it by default.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Reader options that fail on missing or corrupt files instead of silently dropping rows.
STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# By default, a file stream also skips files over a week older than the latest, which can drop backfills.
STRICT_STREAM = {**STRICT_READ, "maxFileAge": "100000d"}


class SharedPath:
    """A path on HDFS, an object store or a local disk, with a ``pathlib``-like API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that programs outside Spark need."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def mkdir(self) -> None:
        self._system.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        matches = self._system.globStatus((self / pattern)._path)
        if not matches:
            return []
        # Joining the paths in the JVM takes one Py4J call, whereas iterating takes three per match.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in listing.split("\n")]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def delete(self) -> None:
        """Delete the path recursively. Use only on paths created by this application."""
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Mark the path for deletion on exit. Use only on paths created by this application."""
        self._system.deleteOnExit(self._path)
