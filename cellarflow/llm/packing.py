"""Packing documents into training sequences by order-preserving dynamic programming.

The token stream keeps the order of the documents. Cuts may fall at ends of documents and
sentences, and in sentences too long for a sequence also elsewhere; dynamic programming
picks those with the least padding plus truncation penalties. The best predecessor of a cut
is the minimum of a sliding window, which a monotone queue keeps at hand.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarflow.llm.vocabularies import load_ranks, sentence_end_ids, token_ids, tokenizer_path

# What a cut costs, in padding tokens: after a document, after a sentence, inside one.
DOCUMENT_CUT, SENTENCE_CUT, OTHER_CUT = 0, 4, 256
# A window of the stream is planned once it holds this many tokens.
PLAN_TOKENS = 1 << 18


def best_cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Ends of the sequences that split a stream at the least padding plus cut costs.

    ``ends`` are the allowed cuts, ascending, at most ``length`` apart, the last at the end of
    the stream; ``costs`` is what each one costs.
    """
    positions, price = [0, *ends.tolist()], [0, *costs.tolist()]
    total, back = [0] * len(positions), [0] * len(positions)
    queue = deque([(0, 0)])  # (total + position, index), both ascending
    for i in range(1, len(positions)):
        here = positions[i]
        while positions[queue[0][1]] < here - length:
            queue.popleft()
        least, back[i] = queue[0]
        total[i] = best = least + length - here + price[i]
        best += here
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, i))
    cuts, i = [], len(positions) - 1
    while i:
        cuts.append(positions[i])
        i = back[i]
    return cuts[::-1]


def powers_of_two(n: int) -> list[int]:
    """``n`` as a sum of different powers of two, the largest first."""
    return [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]


class _Stream:
    """Tokens of consecutive documents that are not yet in a sequence."""

    def __init__(self, length: int, sentence_ends: np.ndarray, task: int):
        self.length, self.sentence_ends = length, sentence_ends
        self.parts: list[tuple[int | None, int, int, np.ndarray]] = []  # id, start, document's tokens, ids
        self.size, self.sequence = 0, task << 40

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def _cuts(self) -> list[int]:
        offsets = np.cumsum([len(ids) for *_, ids in self.parts])
        ids = np.concatenate([ids for *_, ids in self.parts])
        costs = np.where(self.sentence_ends[ids], SENTENCE_CUT, -1)
        costs[offsets - 1] = DOCUMENT_CUT
        ends = np.flatnonzero(costs >= 0) + 1
        gaps = np.diff(ends, prepend=0)
        if (long := np.flatnonzero(gaps > self.length // 2)).size:
            step = max(1, self.length // 32)
            extra = np.concatenate([np.arange(ends[i] - gaps[i] + step, ends[i], step) for i in long])
            costs[extra - 1] = OTHER_CUT
            ends = np.flatnonzero(costs >= 0) + 1
        return best_cuts(ends, costs[ends - 1], self.length)

    def flush(self, last: bool) -> Iterator[tuple]:
        """Pieces of the planned sequences; the last one stays, as the next documents may fill it.

        At the end of the stream it is cut into powers of two, which need no padding.
        """
        if not self.size:
            return
        cuts = self._cuts()
        rest = self.size - (cuts[-2] if len(cuts) > 1 else 0)
        cuts.pop()
        if last:
            cuts += (self.size - rest + np.cumsum(powers_of_two(rest))).tolist()
        done, parts, k = 0, self.parts, 0
        for cut in cuts:
            offset = 0
            while done < cut:
                doc_id, start, tokens, ids = parts[k]
                take = min(len(ids), cut - done)
                yield doc_id, start, take, tokens, self.sequence, offset, ids[:take].astype("<u4").tobytes()
                done, offset = done + take, offset + take
                if take == len(ids):
                    k += 1
                else:
                    parts[k] = (doc_id, start + take, tokens, ids[take:])
            self.sequence += 1
        self.parts, self.size = parts[k:], self.size - done


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def pack_documents(docs: DataFrame, sequence_length: int = 2048, end_id: int = 1, ranks: str | None = None) -> DataFrame:
    """Cut the documents' tokens into sequences of at most ``sequence_length``, a row for each piece.

    A document is the ids of its whole text by the rank file ``ranks`` (by default
    byte_bpe_50k.tiktoken in TOKENIZER_DIR), then ``end_id``; a NULL or empty text has only
    ``end_id``. ``start`` counts the document's ids before the piece, ``offset`` those before
    it in its sequence, and ``token_ids`` holds its ids as little-endian 32-bit numbers. Every
    id lies in exactly one piece. Only doc_id and text are read, and repeated rows are packed
    each by itself.

    Each task packs its partition as one stream in row order, holding about a quarter of a
    million tokens and the document at hand, so no shuffle is needed; the partition's last
    sequence is cut into powers of two. A sequence id holds the task's number above bit 40.
    """
    path = ranks or tokenizer_path("byte_bpe_50k.tiktoken")
    schema = pa.schema([(f.name, pa.binary() if isinstance(f.dataType, T.BinaryType) else pa.int64()) for f in T._parse_datatype_string(PIECES)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = load_ranks(path)
        stream = _Stream(sequence_length, sentence_end_ids(path), TaskContext.get().partitionId())
        batch_of = lambda pieces: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                stream.add(doc_id, np.array([*token_ids(encoding, text.as_py() or ""), end_id], np.int32))
                if stream.size >= PLAN_TOKENS and (pieces := list(stream.flush(last=False))):
                    yield batch_of(pieces)
        if pieces := list(stream.flush(last=True)):
            yield batch_of(pieces)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
