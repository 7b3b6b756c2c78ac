"""Append rows to a document store, all or none.

Document stores take one insert after another, so a failed job would leave half of its documents
and a retried task a second copy.  Here every task stages its documents under a name of its own;
when all tasks have succeeded, the driver publishes exactly the parts they reported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class DocumentStore(Protocol):
    """What a store has to offer; a part is everything one task attempt staged."""

    def stage(self, part: str, documents: Iterable[str]) -> None:
        """Keep JSON documents under the part's name, out of sight of readers."""

    def publish(self, parts: list[str]) -> None:
        """Show the documents of these parts to readers; parts already published stay as they are."""

    def discard(self, part: str) -> None:
        """Remove a part that was staged and not published, if it is there."""


class FolderStore:
    """Documents as JSON lines in a folder of any file system that Arrow knows, one file per part."""

    def __init__(self, uri: str):
        self.files, self.path = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))

    def stage(self, part: str, documents: Iterable[str]) -> None:
        self.files.create_dir(self.path)
        with self.files.open_output_stream(f"{self.path}/_{part}") as out:
            for document in documents:
                out.write(document.encode() + b"\n")

    def publish(self, parts: list[str]) -> None:
        for part in parts:
            if self.files.get_file_info(f"{self.path}/_{part}").type != fs.FileType.NotFound:
                self.files.move(f"{self.path}/_{part}", f"{self.path}/{part}.json")

    def discard(self, part: str) -> None:
        if self.files.get_file_info(f"{self.path}/_{part}").type != fs.FileType.NotFound:
            self.files.delete_file(f"{self.path}/_{part}")


class Staged(WriterCommitMessage):
    def __init__(self, part: str):
        self.part = part


class _Writer(DataSourceWriter):
    def __init__(self, open_store: Callable[[], DocumentStore]):
        self.open_store, self.run = open_store, uuid.uuid4().hex

    def write(self, iterator: Iterator) -> Staged:
        store, context = self.open_store(), TaskContext.get()
        part = f"{self.run}-{context.partitionId()}-{context.taskAttemptId()}"
        try:
            store.stage(part, (row[0] for row in iterator))
        except BaseException:
            store.discard(part)
            raise
        return Staged(part)

    def commit(self, messages: list) -> None:
        self.open_store().publish([m.part for m in messages if m is not None])

    def abort(self, messages: list) -> None:
        store = self.open_store()
        for message in messages:
            if message is not None:
                store.discard(message.part)


def store_documents(df: DataFrame, open_store: Callable[[], DocumentStore]) -> None:
    """Append every row as a JSON document, null fields included, or none if the job fails.

    ``open_store`` connects to the store; it is called in every task and on the driver.  Rows
    with a single text column are taken as documents already in JSON.
    """
    class Documents(DataSource):
        @classmethod
        def name(cls) -> str:
            return "staged_documents"

        def schema(self) -> str:
            return "document string"

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return _Writer(open_store)

    ready = len(df.columns) == 1 and df.dtypes[0][1] == "string"
    document = F.col(df.columns[0]) if ready else F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    df.sparkSession.dataSource.register(Documents)
    df.select(document.alias("document")).write.format("staged_documents").mode("append").save()
