"""Export envelopes of any size, each one JSON document read by many tasks.

Spark's text source cuts a file at every closing square bracket, which also
ends every row, and reads the pieces in parallel. Brackets inside strings cut
rows too early, and a task can't tell whether its part of the file begins
inside a string. So a first pass follows each part under both assumptions and
notes which objects and lists it leaves open. These notes, a few bytes for each
part, settle the true state at every part's start. The second pass then joins
pieces to whole rows; rows that reach into the next part are joined last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.graph import ensure_checkpoint_dir
from starforge.sources.envelope import source_path

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+(")?(\s*+:)?|[\[\]{}]', re.DOTALL)
_STRING_END = re.compile(r'(?:[^"\\]++|\\.)*+(")?', re.DOTALL)
_BATCH = 10_000
_PIECES = ["source_file", "block", "value"]
_NOTES = "source_file string, block long, inside boolean, ends_inside boolean, closed long, opened array<string>"
_TEXTS = "source_file string, block long, number long, part long, text string"


@dataclass
class Place:
    """A place in a document: whether it is inside a string, and which objects
    ('{') and lists ('[') are open there; that of the rows is '[data'.

    Where the beginning is unknown, `closed` counts those closed from before it.
    """

    inside: bool = False
    opened: list[str] = field(default_factory=list)
    closed: int = 0
    named: bool = False

    def in_row(self) -> bool:
        return len(self.opened) > 2 and self.opened[:3] == ["{", "[data", "["]

    def close(self) -> None:
        self.named = False
        if self.opened:
            self.opened.pop()
        else:
            self.closed += 1

    def follow(self, piece: str) -> int | None:
        """Move past a piece and the bracket after it. Returns where in the
        piece a row begins, if one does."""
        row, at = None, 0
        if self.inside:
            end = _STRING_END.match(piece)
            if not end[1]:
                return row
            self.inside, at = False, end.end()
        for token in _TOKEN.finditer(piece, at):
            sign = piece[token.start()]
            if sign == '"':
                if not token[1]:
                    self.inside = True
                    return row
                self.named = token[2] is not None and piece.startswith('"data"', token.start())
            elif sign in "[{":
                self.opened.append("[data" if self.named and sign == "[" else sign)
                self.named = False
                if len(self.opened) == 3 and self.in_row():
                    row = token.start()
            else:
                self.close()
        self.close()
        return row


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The parts of files that a task reads, each with its pieces in order."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in _PIECES), strict=True))
    for part, pieces in groupby(rows, key=lambda row: row[:2]):
        yield part, (row[2] for row in pieces)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    """Texts of rows: whole ones have a number, cut ones the part they come from."""
    kinds = {"source_file": pa.string(), "block": pa.int64(), "number": pa.int64(), "part": pa.int64(), "text": pa.string()}
    return pa.RecordBatch.from_pylist([dict(zip(kinds, row, strict=True)) for row in rows], schema=pa.schema(kinds))


def _note_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (source_file, block), pieces in _parts(batches):
        places = [Place(), Place(inside=True)]
        if block == 0:
            places.pop()
        for piece in pieces:
            for place in places:
                place.follow(piece)
        rows = [
            {"source_file": source_file, "block": block, "inside": bool(i), "ends_inside": p.inside, "closed": p.closed, "opened": p.opened}
            for i, p in enumerate(places)
        ]
        yield pa.RecordBatch.from_pylist(rows)


def part_starts(notes: list[tuple]) -> dict[tuple[str, int], tuple[Place, int | None]]:
    """The place at which each part begins, and the part where the row that is
    open there began. `notes` has one row for each part and assumption."""
    found, by_part = {}, {}
    for source_file, block, inside, *rest in notes:
        by_part.setdefault((source_file, block), {})[inside] = rest
    last, place, began = None, Place(), None
    for part in sorted(by_part):
        if part[0] != last:
            last, place, began = part[0], Place(), None
        found[part] = place, began
        ends_inside, closed, opened = by_part[part][place.inside]
        kept = place.opened[: max(0, len(place.opened) - closed)]
        place = Place(ends_inside, kept + opened)
        began = (began if len(kept) > 2 else part[1]) if place.in_row() else None
    return found


def read_large_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """One row per list in every document's ``data``: source_file, row_index and cells.

    The result equals that of ``read_envelope_rows``, but a document may be
    larger than any worker's memory; only single rows must fit. Elements of
    ``data`` that aren't lists are left out and not counted. The rows' texts
    are checkpointed once.
    """
    ensure_checkpoint_dir(spark)
    text = spark.read.option("lineSep", "]").option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(path)
    pieces = text.select(source_path().alias("source_file"), F.col("_metadata.file_block_start").alias("block"), "value")
    starts = spark.sparkContext.broadcast(part_starts([tuple(r) for r in pieces.mapInArrow(_note_parts, _NOTES).collect()]))

    def join_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (source_file, block), found in _parts(batches):
            start, began = starts.value[source_file, block]
            place, rows, texts, number = Place(start.inside, list(start.opened)), [], [], 0
            for piece in found:
                continued, begin = place.in_row(), place.follow(piece)
                if continued or begin is not None:
                    texts.append(f"{piece[0 if continued else begin:]}]")
                    if place.in_row():
                        continue
                    if began is None:
                        rows.append((source_file, block, number, None, "".join(texts)))
                        number += 1
                    else:
                        rows.append((source_file, began, None, block, "".join(texts)))
                    texts, began = [], None
                    if len(rows) == _BATCH:
                        yield _batch(rows)
                        rows = []
            if texts:
                rows.append((source_file, block, number, block, "".join(texts)) if began is None else (source_file, began, None, block, "".join(texts)))
            yield _batch(rows)

    texts = pieces.mapInArrow(join_rows, _TEXTS).checkpoint()
    cut = texts.where("part IS NOT NULL").groupBy("source_file", "block").agg(
        F.max("number").alias("number"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "text"))), lambda x: x["text"]), "").alias("text")
    )
    whole = texts.where("part IS NULL").select("source_file", "block", "number", "text").unionByName(cut.select("source_file", "block", "number", "text"))
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = texts.where("number IS NOT NULL").groupBy("source_file", "block").agg(F.count("*").alias("rows"))
    offsets = begun.select("source_file", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    cells = F.from_json("text", "array<string>", {"mode": "FAILFAST"})
    return whole.join(offsets, ["source_file", "block"]).select("source_file", (F.col("offset") + F.col("number")).cast("int").alias("row_index"), cells.alias("cells"))
