"""Token-id files: one zstandard frame per document, with a seek table.

A file is a sequence of independent frames, each with the little-endian
unsigned 32-bit ids of one document. Two skippable frames follow: the
documents' ids, and the seek table of the zstandard seekable format (sizes and
checksum of every frame). A reader fetches the end of a file, then only the
frames of the documents it wants; any zstandard tool can unpack a whole file.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.storage import Workspace, file_system
from starforge.llm.words import WHITE_SPACE, byte_table, find_words, text_blocks

FILE_TOKENS = 1 << 25
CACHE_PIECES = 2_000_000
_SKIPPABLE, _SEEK_TABLE, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)
_MANIFEST = "path string, part int, number int, documents long, tokens long"
_KINDS = np.zeros(256, np.uint8)  # ASCII letters and digits 1, other ASCII signs 2, the rest 0
_KINDS[list(range(0x21, 0x7F))] = 2
_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KINDS[ord("'")] = 0
_LATIN_WORD = re.compile("[a-zß-öø-ɏ]+").fullmatch
#: A byte-level vocabulary shows printable Latin-1 bytes as themselves, the others from U+0100 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SIGNS = {byte: chr(0x100 + i) for i, byte in enumerate(sorted(set(range(256)) - set(_SHOWN)))}
_WORKER: dict[str, PieceIds] = {}


class PieceIds:
    """Token ids of every piece of text met so far.

    Texts are cut at white space, and between ASCII letters or digits and
    signs other than the apostrophe, where the tokenizer cuts them too.
    Pieces are looked up by hash, a run of texts at a time. A new piece of
    ASCII letters is a word of the tokenizer; others are cut into its words,
    whose ids are remembered as well.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = CACHE_PIECES):
        self.tokenizer, self.limit = tokenizer, limit
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.lower = tokenizer.normalizer.normalize_str("A") == "a"
        self.table = byte_table(WHITE_SPACE, fold_case=self.lower)
        self.tokenize = tokenizer.model.tokenize
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, list[int]] = {}
        self.ids = bytearray()
        self.hashes = np.zeros(0, np.uint64)  # sorted; the others in the same order
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def word_ids(self, word: str) -> list[int]:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = [token.id for token in self.tokenize(word)]
        return ids

    def encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        """Ids of each piece. Latin words are encoded as they are, all others
        are cut into words in one call."""
        pieces = self.tokenizer.normalizer.normalize_str(" ".join(pieces)).split(" ") if pieces else []
        whole = [_LATIN_WORD(p) for p in pieces]
        text = " ".join(p for p, w in zip(pieces, whole, strict=True) if not w)
        words = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        at = 0
        signs = " ".join(pieces).encode().decode("latin-1").translate(_BYTE_SIGNS).split(_BYTE_SIGNS[0x20])
        for piece, word in zip(signs, whole, strict=False):
            if word:
                yield [token.id for token in self.tokenize(piece)]
                continue
            # A word has one sign for each byte, and only spaces are left out.
            ids, size = [], 0
            while size < len(piece):
                ids += self.word_ids(words[at])
                size += len(words[at])
                at += 1
            yield ids

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Add new pieces. Those with other white space are encoded alone."""
        plain = [p.isascii() and p.isalpha() for p in pieces]
        joined = [not a and p.split() == [p] for p, a in zip(pieces, plain, strict=True)]
        others = self.encode_pieces([p for p, j in zip(pieces, joined, strict=True) if j])
        new, sizes = [], []
        for piece, word, together in zip(pieces, plain, joined, strict=True):
            if word:
                ids = [token.id for token in self.tokenize(piece.lower() if self.lower else piece)]
            else:
                ids = next(others) if together else self.tokenizer.encode(piece, add_special_tokens=False).ids
            new += ids
            sizes.append(len(ids))
        sizes = np.array(sizes, np.int64)
        starts = len(self.ids) // 4 + np.cumsum(sizes) - sizes
        self.ids += np.array(new, "<u4").tobytes()
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (
            np.insert(old, at, added) for old, added in ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes))
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Packed ids of each text that `offsets` delimit in `data`."""
        if len(self.hashes) >= self.limit:
            self.clear()
        text = data.tobytes()
        kinds = _KINDS[data]
        pieces = find_words(data, offsets, self.table, np.flatnonzero(kinds[1:] * kinds[:-1] == 2) + 1)
        hashes, example, place = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            self.learn(hashes[new], [text[a:b].decode() for a, b in zip(pieces.starts[example[new]], pieces.ends[example[new]], strict=True)])
            at = np.searchsorted(self.hashes, hashes)
        starts, sizes = self.starts[at][place], self.sizes[at][place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(self.ids, "<u4")[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[pieces.first]
        found = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        if any(token in text for token in self.special):
            for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
                if any(token in text[a:b] for token in self.special):
                    found[i] = np.array(self.tokenizer.encode(text[a:b].decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return found


class FrameWriter:
    """Writes documents to one open file and closes it with the seek table."""

    def __init__(self, stream):
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=3)
        self.ids: list[int] = []
        self.table: list[bytes] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.stream.write(frame)
        self.ids.append(_NO_ID if doc_id is None else doc_id)
        self.table.append(struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.tokens += len(ids) // 4

    def close(self) -> None:
        names = np.array(self.ids, "<i8").tobytes()
        table = b"".join(self.table) + struct.pack("<IBI", len(self.table), 0x80, _SEEK_END)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(names)) + names)
        self.stream.write(struct.pack("<II", _SEEK_TABLE, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Random access to the documents of one file; `file` can seek."""

    def __init__(self, file):
        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        end = file.seek(0, 2)
        count, _, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != _SEEK_END:
            raise ValueError("the file has no seek table")
        begin = end - 9 - 12 * count
        table = np.frombuffer(self._read(begin, 12 * count), "<u4").reshape(count, 3)
        self.ids = np.frombuffer(self._read(begin - 8 - 8 * count, 8 * count), "<i8")
        self.sizes, self.lengths, self.checks = table.T
        self.places = np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths // 4, dtype=np.int64)])

    def _read(self, place: int, size: int) -> bytes:
        self.file.seek(place)
        return self.file.read(size)

    def document(self, number: int) -> bytes:
        """Packed ids of the document at this position; fails if they are damaged."""
        ids = self.unpacker.decompress(self._read(int(self.places[number]), int(self.sizes[number])))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.checks[number]:
            raise ValueError(f"frame {number} doesn't match its checksum")
        return ids

    def find(self, doc_id: int) -> list[int]:
        """Positions of the documents with this id."""
        return np.flatnonzero(self.ids == doc_id).tolist()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Encode `docs` (doc_id, text) and write them in ascending doc_id order.

    The tokenizer must be a BPE of the tokenizers library that drops white space.
    Every document ends with `end_id`; a null text has only that. Rows without
    doc_id come first, repeated rows follow each other. Returns the written
    files (path, part, number, documents, tokens); their order is that of part
    and number. A file counts only if it is listed there, so a task that ran
    twice does no harm.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text").select("doc_id", "text", F.spark_partition_id().alias("part"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_path not in _WORKER:
            _WORKER[tokenizer_path] = PieceIds(Tokenizer.from_str(model.value))
        pieces = _WORKER[tokenizer_path]
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        out, path, part, number = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            row = {"path": path, "part": part, "number": number, "documents": len(out.ids), "tokens": out.tokens}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, data, offsets in text_blocks(batch.column("text")):
                for doc_id, ids in zip(doc_ids[row:], pieces.encode(data, offsets), strict=False):
                    if out is None:
                        name, part = f"{uuid.uuid4().hex}.tokens.zst", batch.column("part")[0].as_py()
                        path, out = f"{folder}/{name}", FrameWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                    out.add(doc_id, ids + end)
                    if out.tokens >= file_tokens:
                        yield closed()
                        out, number = None, number + 1
        if out is not None:
            yield closed()

    return ordered.mapInArrow(write, _MANIFEST)


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document back: (doc_id, start, n_tokens, ids_crc32).

    `start` counts the ids of all documents before it, in the order of the
    files; `ids_crc32` is the unsigned CRC-32 of the packed ids.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch.path, batch.base, strict=True):
                store, place = file_system(path)
                with store.open_input_file(place) as file:
                    reader = FrameReader(file)
                    sums = [zlib.crc32(reader.document(i)) for i in range(len(reader.ids))]
                ids = pd.array(reader.ids, "Int64")
                ids[reader.ids == _NO_ID] = pd.NA
                yield pd.DataFrame({"doc_id": ids, "start": base + reader.starts[:-1], "n_tokens": (reader.lengths // 4).astype(np.int64), "ids_crc32": pd.array(sums, "int64")})

    return placed.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_by_id(path: str, doc_ids: Iterable[int]) -> dict[int, list[np.ndarray]]:
    """Token ids of the wanted documents of one file; reads only their frames."""
    store, place = file_system(path)
    with store.open_input_file(place) as file:
        reader = FrameReader(file)
        return {i: [np.frombuffer(reader.document(n), "<u4") for n in reader.find(i)] for i in doc_ids}


def tokenize_to_files(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write `docs` to token files in the shared folder and read them back."""
    space = Workspace(docs.sparkSession)
    files = write_token_files(docs, f"{space.path}/files", tokenizer_path, end_id)
    return read_token_files(space.store(files, "manifest"))
