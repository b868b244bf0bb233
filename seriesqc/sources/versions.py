"""Versions of a stored table, one of which is active for all sessions.

Each version is a folder of Parquet files that never changes.  A log beside
them says which versions there are and which one is active.  A log entry is
written elsewhere first and then renamed to the next free number, which either
happens as a whole or fails: so a table is switched for everybody at once, two
writers never undo each other's entry, and a write that fails leaves no trace in
the log.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """The versions stored below ``root``, a folder that all sessions can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str):
        return self._hadoop.fs.Path(f"{self.root}/{name}")

    def _last_entry(self) -> tuple[int, dict[str, Any]]:
        """Number and content of the newest log entry."""
        log = self._path("log")
        files = log.getFileSystem(self._conf)
        names = [f.getPath().getName() for f in files.listStatus(log)] if files.exists(log) else []
        last = max((int(name) for name in names if name.isdigit()), default=0)
        if not last:
            return 0, {"versions": {}, "active": []}
        stream = files.open(self._path(f"log/{last:012d}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return last, json.loads(text)

    def _append(self, change: Callable[[dict[str, Any]], Any]) -> Any:
        """Write a log entry with the state after ``change``, which is applied anew if another writer comes first."""
        context = self._hadoop.fs.FileContext.getFileContext(self._path("log").toUri(), self._conf)
        never_replace = self.spark.sparkContext._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
        never_replace[0] = self._hadoop.fs.Options.Rename.NONE
        while True:
            last, state = self._last_entry()
            result = change(state)
            draft = self._path(f"log/draft-{uuid.uuid4().hex}")
            stream = draft.getFileSystem(self._conf).create(draft, False)
            stream.write(bytearray(json.dumps(state), "utf-8"))
            stream.close()
            try:
                context.rename(draft, self._path(f"log/{last + 1:012d}"), never_replace)
                return result
            except Py4JJavaError as error:
                if "FileAlreadyExistsException" not in str(error.java_exception):
                    raise

    def publish(self, df: DataFrame, note: Any = None) -> int:
        """Store ``df`` as a new version and make it active; returns its number.

        The active version stays as it is until all rows are written.  ``note``
        is kept with the version and may be anything that JSON can hold.
        """
        folder = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/data/{folder}")

        def add(state: dict[str, Any]) -> int:
            number = len(state["versions"]) + 1
            state["versions"][str(number)] = {"folder": folder, "schema": df.schema.json(), "note": note}
            state["active"].append(number)
            return number

        return self._append(add)

    def undo(self) -> int | None:
        """Make the version active that was so before; returns its number, or None if there was none.

        Nothing is deleted: the version that was active can still be read.
        """

        def back(state: dict[str, Any]) -> int | None:
            del state["active"][-1:]
            return state["active"][-1] if state["active"] else None

        return self._append(back)

    def numbers(self) -> list[int]:
        """All versions, oldest first."""
        return sorted(map(int, self._last_entry()[1]["versions"]))

    def active(self) -> int | None:
        return (self._last_entry()[1]["active"] or [None])[-1]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default of the active one.

        The result stays on the version it was made from, whatever is published later.
        """
        return self.read_with_note(version)[0]

    def read_with_note(self, version: int | None = None) -> tuple[DataFrame, Any]:
        """A version's rows and the note it was published with."""
        from pyspark.sql.types import StructType

        state = self._last_entry()[1]
        version = version if version is not None else (state["active"] or [None])[-1]
        if str(version) not in state["versions"]:
            raise LookupError(f"{self.root} has no version {version}")
        entry = state["versions"][str(version)]
        schema = StructType.fromJson(json.loads(entry["schema"]))
        return self.spark.read.schema(schema).parquet(f"{self.root}/data/{entry['folder']}"), entry["note"]
