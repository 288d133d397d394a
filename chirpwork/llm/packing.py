"""Packing documents into training sequences of equal attention cost."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows
from chirpwork.llm.tokens import word_ids

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Documents, and their tokens, that are packed together in one task.
WINDOW_DOCUMENTS = 4096
WINDOW_TOKENS = 8_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    attention_weight: float = 1.0 / 2048,
) -> DataFrame:
    """Place every token of `docs` (doc_id, text) in a sequence of at most `sequence_tokens`.

    A document is its token ids and then `end_id`.  What fills whole sequences
    is cut off first.  The rests go, longest first, to the sequence with the
    lowest cost that still has room, where a piece of n tokens costs
    n + attention_weight * n * n.  A rest that fits nowhere whole is cut over
    the emptiest sequences.  Each window of documents of a task uses the fewest
    possible sequences, so it pads less than one sequence in all.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (its place in the sequence, without gaps).  There is no shuffle:
    tasks pack what they read.

    A NULL text counts as empty and gives a piece of one token.  Repeated rows
    and NULL ids are packed like any others.  An empty table gives no rows.
    Columns other than doc_id and text are not read.
    """

    def pack(batches):
        encode = word_ids(tokenizer_file).encode
        end = np.asarray([end_id], "<u4").tobytes()
        first_id = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0
        for batch in few_rows(batches):
            ids = encode([t or "" for t in batch.column(1).to_pylist()])
            for doc, text_ids in zip(batch.column(0).to_pylist(), ids):
                waiting.append((doc, text_ids + end))
                tokens += len(text_ids) // 4 + 1
                if len(waiting) == WINDOW_DOCUMENTS or tokens >= WINDOW_TOKENS:
                    first_id, packed = pack_window(waiting, sequence_tokens, attention_weight, first_id)
                    yield packed
                    waiting, tokens = [], 0
        if waiting:
            yield pack_window(waiting, sequence_tokens, attention_weight, first_id)[1]

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def pack_window(docs: list, size: int, attention_weight: float, next_id: int) -> tuple[int, pa.RecordBatch]:
    """Pack (doc_id, id bytes) pairs; returns the next free sequence id and the pieces."""
    pieces, rests = [], []  # (document, start, length, sequence, offset)
    for i, (_, ids) in enumerate(docs):
        n = len(ids) // 4
        for start in range(0, n - size + 1, size):
            pieces.append((i, start, size, next_id, 0))
            next_id += 1
        if n % size:
            rests.append((n % size, i, n - n % size))
    rests.sort(key=lambda r: (-r[0], r[1]))
    sequences = -(-sum(r[0] for r in rests) // size)
    room, cost = np.full(sequences, size), np.zeros(sequences)
    for length, i, start in rests:
        while length:
            fits = np.flatnonzero(room >= length)
            to = fits[np.argmin(cost[fits])] if len(fits) else np.argmax(room)
            n = min(length, int(room[to]))
            pieces.append((i, start, n, next_id + int(to), size - int(room[to])))
            room[to] -= n
            cost[to] += n + attention_weight * n * n
            start, length = start + n, length - n
    columns = list(zip(*pieces))
    arrays = [
        pa.array([docs[i][0] for i in columns[0]], pa.int64()),
        pa.array(columns[1], pa.int64()),
        pa.array(columns[2], pa.int64()),
        pa.array([docs[i][1][4 * s : 4 * (s + n)] for i, s, n, _, _ in pieces], pa.binary()),
        pa.array([len(docs[i][1]) // 4 for i in columns[0]], pa.int64()),
        pa.array(columns[3], pa.int64()),
        pa.array(columns[4], pa.int64()),
    ]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return next_id + sequences, pa.RecordBatch.from_arrays(arrays, names)


ship_with_tasks(__name__)
