"""Records of quoted CSV files whose fields may hold line breaks, read by many tasks per file.

Spark cuts a file into byte ranges at line ends, but a line end inside quotes ends no record.
Whether a range starts inside quotes depends on everything before it.  So each range is first
reduced to what it does to that state: does it end inside quotes if it starts outside, and if it
starts inside?  Chaining these answers over a file's ranges, two flags each, gives every start.
In a second pass each task joins the lines of its own records; the few records that cross ranges
are put together from their parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import reliable_checkpoint


def open_quotes(delimiter: str = ",") -> re.Pattern:
    """Matches a line whose last field opens quotes and does not close them.

    Quotes count only at the start of a field, and a doubled one stands for itself; what follows
    a closed quote belongs to the field up to the next delimiter.  A line that starts inside
    quotes can be asked with a quote put before it.
    """
    d = re.escape(delimiter)
    quoted = r'"(?:[^"]|"")*+'
    return re.compile(rf'(?:(?:{quoted}"[^{d}]*+|[^"{d}][^{d}]*+|){d})*+{quoted}\Z')


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array, list[int]]]:
    """Stretches of one byte range each: its columns, its lines, and which of them have quotes."""
    for batch in batches:
        start = 0
        keys = batch.column("file").to_numpy(), batch.column("start").to_numpy()
        changes = ((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])).nonzero()[0] + 1
        for end in [*changes, batch.num_rows]:
            part = batch.slice(start, end - start)
            if part.num_rows:
                lines = part.column("line")
                quoted = pc.indices_nonzero(pc.match_substring(lines, '"')).to_pylist()
                yield {c: part.column(c)[0].as_py() for c in part.schema.names if c != "line"}, lines, quoted
            start = end


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        F.col("value").alias("line"))


def range_states(lines: DataFrame, opens: re.Pattern) -> DataFrame:
    """Per byte range (``file``, ``start``): does it start ``inside`` quotes, does it end so (``open``),
    and ``owner``, the range in which the record that is open at its start began."""
    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[tuple, list[bool]] = {}
        for key, column, quoted in _ranges(batches):
            state = ends.setdefault((key["file"], key["start"], key["length"]), [False, True, False])
            for i in quoted:
                line = column[i].as_py()
                after = [bool(opens.match(line)), bool(opens.match('"' + line))]
                state[2] |= not after[1]
                state[0], state[1] = after[state[0]], after[state[1]]
        for key, state in ends.items():
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "start", "length", "outside", "inside", "closes"), (*key, *state), strict=True))])

    def chained(ranges: pd.DataFrame) -> pd.DataFrame:
        inside, owner, rows = False, -1, []
        for r in ranges.sort_values("start").itertuples():
            ends = r.inside if inside else r.outside
            rows.append((r.file, r.start, r.length, inside, ends, owner))
            if ends and (not inside or r.closes):
                owner = r.start
            inside = ends
        return pd.DataFrame(rows, columns=["file", "start", "length", "inside", "open", "owner"])

    return lines.mapInArrow(effects, "file long, start long, length long, outside boolean, inside boolean, closes boolean") \
        .groupBy("file").applyInPandas(chained, "file long, start long, length long, inside boolean, open boolean, owner long")


def quoted_records(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Every record of the files at ``path`` as text (``record``), and whether it is its file's first (``header``).

    Records end with a line feed, before which a carriage return is dropped.  Empty lines are no records.
    """
    opens = open_quotes(delimiter)
    lines = _lines(spark, path)
    states = reliable_checkpoint(range_states(lines, opens))  # two flags per range of some 128 MB

    def joined(batches: Iterator[pa.RecordBatch], parts: bool) -> Iterator[pa.RecordBatch]:
        """Records of each range; with ``parts`` only the pieces of records that cross ranges."""
        current, held, inside, first, owner = None, [], False, False, None

        def row(text: str, header: bool, whose: int | None) -> pa.RecordBatch:
            return pa.record_batch({"file": pa.array([current[0]]), "start": pa.array([current[1]]), "owner": pa.array([whose], pa.int64()),
                                    "header": pa.array([header]), "record": pa.array([text])})

        for key, column, quoted in _ranges(batches):
            if current != (key["file"], key["start"]):
                if held and parts:
                    yield row("\n".join(held), first, owner)
                current, held = (key["file"], key["start"]), []
                inside, owner = key["inside"], key["owner"] if key["inside"] else current[1]
                first = current[1] == 0
            done = 0
            for i in [*quoted, len(column)]:
                if inside:
                    held += column.slice(done, i - done).to_pylist()
                elif i > done and not parts:
                    plain = column.slice(done, i - done)
                    yield pa.record_batch({"file": pa.repeat(current[0], len(plain)), "start": pa.repeat(current[1], len(plain)),
                                           "owner": pa.nulls(len(plain), pa.int64()),
                                           "header": pa.array([first] + [False] * (len(plain) - 1)), "record": plain})
                if i > done and not inside:
                    first = False
                if i == len(column):
                    break
                line = column[i].as_py()
                after = bool(opens.match('"' + line if inside else line))
                held.append(line)
                if not after:
                    crosses = owner != current[1]
                    if crosses == parts:
                        yield row("\n".join(held), first, owner if crosses else None)
                    held, owner, first = [], current[1], False
                inside, done = after, i + 1
        if held and parts:
            yield row("\n".join(held), first, owner)

    schema = "file long, start long, owner long, header boolean, record string"
    keys = ["file", "start", "length"]
    known = F.coalesce("inside", F.raise_error(F.lit(
        "the files were cut differently when read again; fix spark.sql.files.minPartitionNum")).cast("boolean"))
    records = lines.join(F.broadcast(states), keys, "left").select(*keys, known.alias("inside"), "owner", "line") \
        .mapInArrow(lambda b: joined(b, parts=False), schema).select("header", "record")
    crossing = states.filter("inside OR open")
    if crossing.count():
        pieces = lines.join(F.broadcast(crossing), keys).select(*keys, "inside", "owner", "line").mapInArrow(lambda b: joined(b, parts=True), schema)
        whole = pieces.groupBy("file", "owner").agg(F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("start", "record"))).alias("p"))
        records = records.union(whole.select("header", F.array_join(F.transform("p", lambda p: p["record"]), "\n")))
    return records.select("header", F.regexp_replace("record", r"\r$", "").alias("record")).filter("record <> ''")
