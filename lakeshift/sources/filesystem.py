"""Metadata operations on the storage the cluster reads: Hadoop FileSystem calls.

Only metadata moves through here (exists, rename, make folder, list names); data is
always read and written by Spark tasks. Deletion is limited to folders this process
created in the same run (staging), which callers track themselves.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Absolute paths whose characters stand for themselves in paths, URIs and glob patterns.
_PLAIN = re.compile(r"((?:[a-z][a-z0-9]*:(?://[A-Za-z0-9@._:-]*)?)?)((?:/[A-Za-z0-9_=@+-][A-Za-z0-9_=@+.-]*)+)/?")
# Paths looked up by one call.
PATHS_PER_CALL = 200


class FileSystem:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = jvm.org.apache.hadoop.fs.Path
        self._file_util = jvm.org.apache.hadoop.fs.FileUtil
        self._filesystems: dict[str, object] = {}
        self._prefixes: dict[str, tuple[str, str]] = {}
        self._lock = threading.Lock()

    def _path(self, path: str):
        return self._path_class(path)

    def _fs(self, path: str):
        """The Hadoop FileSystem of ``path``, cached per scheme and authority."""
        scheme, sep, rest = path.partition("://")
        key = f"{scheme}://{rest.split('/', 1)[0]}" if sep else path.split(":", 1)[0] if ":" in path else ""
        with self._lock:
            fs = self._filesystems.get(key)
        if fs is None:
            fs = self._path(path).getFileSystem(self._conf)
            with self._lock:
                self._filesystems[key] = fs
        return fs

    def _both_forms(self, path: str) -> tuple[str, str]:
        """``path`` qualified, and that in URI form.

        Storage is asked once per scheme and authority for plain paths, as thousands of
        tables need both forms, and each time for paths with characters that may be escaped.
        """
        plain = _PLAIN.fullmatch(path)
        if plain is None:
            p = self._path(path)
            qualified = p.getFileSystem(self._conf).makeQualified(p).toString()
            return qualified, self.uri_of_qualified(qualified)
        start, rest = plain.groups()
        if start not in self._prefixes:
            p = self._path(f"{start}/x")
            qualified = p.getFileSystem(self._conf).makeQualified(p).toString()
            self._prefixes[start] = qualified.removesuffix("/x"), self.uri_of_qualified(qualified).removesuffix("/x")
        return tuple(prefix + rest for prefix in self._prefixes[start])

    def qualify(self, path: str) -> str:
        """Fully qualified, normalised form of ``path`` (scheme and authority added)."""
        return self._both_forms(path)[0]

    def uri(self, path: str) -> str:
        """Qualified path in URI form, as Spark reports it in ``_metadata.file_path``."""
        return self._both_forms(path)[1]

    def uri_of_qualified(self, qualified: str) -> str:
        """URI form of a path already in qualified form (one call instead of two)."""
        return self._path(qualified).toUri().toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def existing(self, paths) -> set[str]:
        """Those of ``paths`` that exist, looked up many at a time."""
        starts: dict[str, list[str]] = {}
        odd = []
        for path in set(paths):
            plain = _PLAIN.fullmatch(path)
            if plain is None:
                odd.append(path)
            else:
                starts.setdefault(plain[1], []).append(path)
        chunks = [(start, some[i:i + PATHS_PER_CALL]) for start, some in starts.items() for i in range(0, len(some), PATHS_PER_CALL)]

        def found(chunk) -> list[str]:
            start, some = chunk
            pattern = self._path(f"{start}/{{{','.join(_PLAIN.fullmatch(path)[2][1:] for path in some)}}}")
            statuses = self._fs(some[0]).globStatus(pattern)
            # Plain paths hold no commas, so one text "{a,b}" carries them all.
            text = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(self._file_util.stat2Paths(statuses))
            there = {self.qualify(path) for path in text[1:-1].split(",") if path}
            return [path for path in some if self.qualify(path) in there]

        there = {path for some in parallel_map(found, chunks) for path in some}
        return there | {path for path, exists in zip(odd, parallel_map(self.exists, odd)) if exists}

    def is_folder(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> bool:
        target_path = self._path(target)
        parent = target_path.getParent()
        if parent is not None:
            self._fs(target).mkdirs(parent)
        return bool(self._fs(source).rename(self._path(source), target_path))

    def remove_own(self, path: str) -> None:
        """Remove a folder that this run created (staging); never a caller's path."""
        self._fs(path).delete(self._path(path), True)

    def copy_tree(self, source: str, target: str) -> None:
        self._file_util.copy(self._fs(source), self._path(source), self._fs(target), self._path(target), False, self._conf)

    def write_text(self, path: str, text: str) -> None:
        """Write a small new file whole; a file already there is an error."""
        out = self._fs(path).create(self._path(path), False)
        out.write(bytearray(text.encode()))
        out.close()

    def data_files(self, path: str) -> list[str]:
        """Qualified paths of files below ``path`` whose names do not start with '_' or '.'."""
        out = []
        root = self.qualify(path)
        it = self._fs(path).listFiles(self._path(path), True)
        while it.hasNext():
            status = it.next()
            rel = status.getPath().toString()[len(root) + 1:]
            if not any(seg.startswith(("_", ".")) for seg in rel.split("/")):
                out.append(status.getPath().toString())
        return out


_POOL = None
_POOL_LOCK = threading.Lock()
METADATA_THREADS = 16


def _pool():
    global _POOL
    with _POOL_LOCK:
        if _POOL is None:
            from concurrent.futures import ThreadPoolExecutor

            _POOL = ThreadPoolExecutor(max_workers=METADATA_THREADS, thread_name_prefix="lakeshift-metadata")
        return _POOL


def parallel_map(fn, items) -> list:
    """Apply a metadata call to many items from a few long-lived driver threads.

    Used for per-table storage calls (exists, rename, small copies) whose latency,
    not work, dominates. py4j gives each thread its own JVM connection; keeping the
    threads alive keeps those connections open between calls. Calls made from a
    pool thread run inline, so nested use cannot exhaust the pool.
    """
    items = list(items)
    if len(items) <= 1 or threading.current_thread().name.startswith("lakeshift-metadata"):
        return [fn(i) for i in items]
    return list(_pool().map(fn, items))


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_folders(spark: SparkSession, reader: DataFrameReader, folders: list[str]) -> DataFrame:
    """``reader.load(folders)`` for thousands of small folders.

    Spark lists each folder in a task of its own, whose start takes longer than the listing;
    here a few tasks per core share them.
    """
    before = spark.conf.get(_LISTING_TASKS, None)
    spark.conf.set(_LISTING_TASKS, min(int(before or 10_000), 4 * spark.sparkContext.defaultParallelism))
    try:
        return reader.load(folders)
    finally:
        if before is None:
            spark.conf.unset(_LISTING_TASKS)
        else:
            spark.conf.set(_LISTING_TASKS, before)


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """Directory-name form of a partition value, as Spark writes it."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(value)


_LOCAL_FOLDERS: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local session without either gets a fresh temporary folder, as in tests; a
    cluster session must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or _LOCAL_FOLDERS.get(id(sc))
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = _LOCAL_FOLDERS.setdefault(id(sc), tempfile.mkdtemp(prefix="lakeshift-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark).rstrip('/')}/lakeshift/{purpose}-{uuid.uuid4().hex[:12]}"
