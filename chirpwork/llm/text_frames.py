"""Fill-in-the-middle training texts from long texts that are stored in compressed frames.

A text is kept as independent zstandard frames with the count of lines up to
the end of each.  A cut at a line is found from the counts, and only the frame
around it is decompressed; all others go to their new place as they are.
Frames in a row are also one valid zstandard stream.  Texts are handled as
UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows

#: Bytes of text in a frame, about.
FRAME_BYTES = 1 << 16

#: Marks before the parts of a rearranged text.  Each is a frame of its own.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)

#: No frame of a mark is longer.
MARK_FRAME_BYTES = 32

RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


class FramedText:
    """A text as compressed frames, with the lines and characters up to the end of each."""

    def __init__(self, data: bytes, compress, decompress, frame_bytes: int = FRAME_BYTES):
        self.compress, self.decompress = compress, decompress
        self.frames, self.lines, self.chars = [], [0], [0]
        start = 0
        while start < len(data):
            end = min(start + frame_bytes, len(data))
            while end < len(data) and data[end] & 0xC0 == 0x80:  # within a character
                end += 1
            piece = data[start:end]
            self.frames.append(compress(piece))
            self.lines.append(self.lines[-1] + piece.count(b"\n"))
            self.chars.append(self.chars[-1] + len(piece.decode("utf-8", "replace")))
            start = end
        self.open_line = bool(data) and not data.endswith(b"\n")
        self._read: tuple[int, bytes] = (-1, b"")

    @property
    def n_lines(self) -> int:
        return self.lines[-1] + self.open_line

    def read(self, frame: int) -> bytes:
        """A frame's text; the last one read is remembered."""
        if self._read[0] != frame:
            self._read = (frame, self.decompress(self.frames[frame]))
        return self._read[1]

    def after_line(self, line: int) -> tuple[int, int]:
        """The frame and byte at which the first `line` lines end."""
        frame = max(0, bisect_left(self.lines, line) - 1)
        if line > self.lines[-1]:
            return len(self.frames), 0
        end = 0
        for _ in range(line - self.lines[frame]):
            end = self.read(frame).index(b"\n", end) + 1
        return frame, end

    def chars_before(self, cut: tuple[int, int]) -> int:
        frame, byte = cut
        return self.chars[frame] + (len(self.read(frame)[:byte].decode("utf-8", "replace")) if byte else 0)

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """The frames of the text between two cuts; only frames with a cut are compressed anew."""
        (first, a), (last, b) = start, end
        if first == last:
            pieces = [self.read(first)[a:b]] if b > a else []
            return [self.compress(p) for p in pieces]
        head = [self.compress(self.read(first)[a:])] if a else [self.frames[first]]
        return head + self.frames[first + 1 : last] + ([self.compress(self.read(last)[:b])] if b else [])


def rearrange(doc_id: int | None, data: bytes, codec, seed: int, percent: int, suffix_first: int) -> tuple:
    """The result columns of one text, without its id."""
    text = FramedText(data, *codec)
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h = [int.from_bytes(key[i : i + 4]) for i in range(0, 16, 4)]
    n = text.n_lines
    if not data or any(m in data for m in MARKS) or h[2] % 100 >= percent:
        return n, "plain", None, None, text.frames
    first, second = (text.after_line(line) for line in sorted(x % (n + 1) for x in h[:2]))
    parts = {
        PREFIX: text.between((0, 0), first),
        MIDDLE: text.between(first, second),
        SUFFIX: text.between(second, (len(text.frames), 0)),
    }
    form, order = ("spm", (SUFFIX, PREFIX, MIDDLE)) if h[3] % 100 < suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    before = text.chars_before(first)
    frames = [f for mark in order for f in (text.compress(mark), *parts[mark])]
    return n, form, before, text.chars_before(second) - before, frames


def restored(frames: list[bytes], form: str, decompress) -> Iterator[bytes]:
    """The original text of a rearranged one, a frame at a time."""
    parts = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    part = parts[PREFIX]
    for frame in frames:
        mark = decompress(frame) if form != "plain" and len(frame) <= MARK_FRAME_BYTES else None
        if mark in parts:
            part = parts[mark]
        else:
            part.append(frame)
    return (decompress(f) for part in parts.values() for f in part)


def _codec():
    return zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress


def _batch(rows: list[tuple], columns: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in columns.split(",")])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut each text of `docs` (doc_id, text) at two lines and move the middle part to the end.

    The cuts and the form follow from `seed` and the id, so each run gives the
    same texts.  `percent` of the texts are rearranged, and `suffix_first`
    percent of these have the suffix before the prefix (`spm`, else `psm`).  A
    text that is empty or holds a mark stays as it is (`plain`).

    Returns per document doc_id, n (its lines), form, the characters of prefix
    and middle (NULL if plain), and the new text as zstandard frames in order.
    A NULL text counts as empty.  Repeated rows each give a row, those without
    an id share their cuts, and an empty table gives none.  Other columns are
    not read.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]

    def cut(batches):
        codec = _codec()
        for batch in few_rows(batches):
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            yield _batch([(i, *rearrange(i, t or b"", codec, seed, percent, suffix_first)) for i, t in rows], RESULT, kinds)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, RESULT)


def text_digests(filled: DataFrame) -> DataFrame:
    """SHA-256 of each rearranged text, and of the original read back from it, frame by frame."""
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def digest(batches):
        decompress = _codec()[1]
        for batch in few_rows(batches):
            rows = []
            for *kept, frames in zip(*(c.to_pylist() for c in batch.columns)):
                output, original = hashlib.sha256(), hashlib.sha256()
                for frame in frames:
                    output.update(decompress(frame))
                for piece in restored(frames, kept[2], decompress):
                    original.update(piece)
                rows.append((*kept, output.hexdigest(), original.hexdigest()))
            yield _batch(rows, DIGESTS, kinds)

    return filled.mapInArrow(digest, DIGESTS)


ship_with_tasks(__name__)
