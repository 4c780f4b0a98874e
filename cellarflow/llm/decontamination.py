"""Find passages of benchmark items in training documents through an FM-index of each shard of them.

A shard is what a task holds of the documents at a time. Its words become numbers; words that no
item has are left out, and so are stretches too short for any phrase, which keeps the index
small. All phrases of the benchmark are then searched in the index, and what they cover is merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.shingles import in_chunks, mix, prefix_hashes
from cellarflow.llm.storage import saved
from cellarflow.llm.word_index import WordIndex

WINDOW_WORDS = 10
SHARD_CHARACTERS = 4_000_000
_PIECE = 1_000_000
# Letters, digits and everything beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_GAP = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _pieces(text: str) -> Iterator[str]:
    """Long texts in pieces of about a million characters that cut no word."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words with A-Z in lower case, and how many words each text has."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = _LOWER[np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums, inverses = prefix_hashes(data)
    ends_of_text = np.cumsum([len(e) + 1 for e in encoded])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.diff(np.searchsorted(starts, ends_of_text), prepend=0)


@dataclass
class Phrases:
    """All windows of some benchmark items, as numbers of their vocabulary."""

    vocabulary: np.ndarray  # ascending word hashes; the word at place i is the number i + 1
    windows: np.ndarray  # a row for each different window, filled up with -1 on the left
    lengths: np.ndarray
    holders: list[list[str]]  # the items that have each window

    @classmethod
    def of(cls, items: list[tuple[str, str]]) -> Phrases:
        hashes, counts = hashed_words([text for _, text in items])
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        holders: dict[tuple[int, ...], set[str]] = {}
        end = 0
        for (name, _), count in zip(items, counts.tolist()):
            words, end = (numbers[end : end + count] + 1).tolist(), end + count
            for i in range(max(1, count - WINDOW_WORDS + 1) if count else 0):
                holders.setdefault(tuple(words[i : i + WINDOW_WORDS]), set()).add(name)
        windows = np.full((len(holders), WINDOW_WORDS), -1, np.int64)
        for row, window in zip(windows, holders):
            row[WINDOW_WORDS - len(window) :] = window
        return cls(vocabulary, windows, (windows >= 0).sum(1), [sorted(h) for h in holders.values()])

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Words as numbers, 0 for words that no item has."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0).astype(np.int32)


def _long_stretches(words: np.ndarray, counts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of at least ``shortest`` known words within a text, a 0 after each, and where each number comes from."""
    known = words > 0
    edge = np.zeros(len(words) + 1, bool)
    edge[np.cumsum(counts)] = True
    edge[1:] |= ~known
    edge[:-1] |= ~known
    bounds = np.unique(np.concatenate([[0], np.flatnonzero(edge), [len(words)]]))
    starts, ends = bounds[:-1], bounds[1:]
    long = (ends - starts >= shortest) & known[np.minimum(starts, max(0, len(words) - 1))] if len(words) else np.zeros(0, bool)
    starts, sizes = starts[long], (ends - starts)[long] + 1
    origin = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    text = np.append(words, 0)[origin]
    text[np.cumsum(sizes) - 1] = 0
    return text, origin


def search_shard(texts: list[str], phrases: Phrases) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
    """For each text: its number of words, the words that phrases cover as merged (start, end) spans, and the items they are of."""
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in _pieces(text)]
    owner = np.array([i for i, _ in pieces], np.int64)
    parts, piece_counts = [], np.zeros(0, np.int64)
    for start, end in in_chunks([p for _, p in pieces]):
        hashes, sizes = hashed_words([p for _, p in pieces[start:end]])
        parts.append(phrases.numbered(hashes))
        piece_counts = np.append(piece_counts, sizes)
    counts = np.bincount(owner, piece_counts, minlength=len(texts)).astype(np.int64)
    spans, items = [np.zeros((0, 2), np.int64) for _ in texts], [set() for _ in texts]
    if not parts:
        return counts, spans, items
    words = np.concatenate(parts)
    text, origin = _long_stretches(words, counts, int(phrases.lengths.min()))
    if not len(text):
        return counts, spans, items
    number, position = WordIndex(text).find(phrases.windows)
    if not len(number):
        return counts, spans, items

    starts = origin[position]
    ends_of_text = np.cumsum(counts)
    holder = np.searchsorted(ends_of_text, starts, side="right")
    for i, n in np.unique(np.stack([holder, number], axis=1), axis=0).tolist():
        items[i].update(phrases.holders[n])
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + phrases.lengths[number], minlength=len(words) + 1)
    covered = np.cumsum(change[:-1]) > 0
    for i in np.unique(holder).tolist():
        first = int(ends_of_text[i] - counts[i])
        spans[i] = np.flatnonzero(np.diff(covered[first : int(ends_of_text[i])], prepend=False, append=False)).reshape(-1, 2)
    return counts, spans, items


_FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _search(docs: DataFrame, columns: list[str], phrases: Phrases) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            texts = [t or "" for t in batch["_text"].to_pylist()]
            for start, end in in_chunks(texts, SHARD_CHARACTERS):
                counts, spans, items = search_shard(texts[start:end], phrases)
                part = batch.slice(start, end - start)
                found = {
                    "n_words": pa.array(counts),
                    "spans": pa.array([[{"start": a, "end": b} for a, b in s.tolist()] for s in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                }
                yield pa.record_batch({c: part[c] for c in columns} | found)

    kept = docs.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(search, f"{schema}, {_FOUND}")


def _merged(spans):
    """Overlapping and touching spans as one, within SQL."""
    span = "array<struct<start:long,end:long>>"

    def add(done, s):
        last = F.element_at(done, -1)
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < s["start"])
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(apart, F.concat(done, F.array(s))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.array_sort(spans), F.array().cast(span), add)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", characters_at_once: int = 50_000_000) -> DataFrame:
    """What each document shares with the items of ``benchmark``: (id, n_words, spans, items), a row for each document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    phrase is ten consecutive words of an item, or all of an item with fewer. ``spans`` are the
    words, counted from 0, that occurrences of phrases cover, as merged (start, end) without the
    end; ``items`` are the item_ids, as sorted texts, whose phrases occur. NULL and empty texts have
    no words, items without words have no phrases, and a repeated item_id counts as one item.
    Words are told apart by 64-bit hashes.

    The phrases go to all tasks, for about ``characters_at_once`` characters of items at a time; a
    larger benchmark is searched in several passes over the documents.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // characters_at_once))
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where("name is not null and text is not null")
    found = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow()
        phrases = Phrases.of(list(zip(held["name"].to_pylist(), held["text"].to_pylist())))
        if not len(phrases.windows):
            # A phrase that occurs nowhere, so that the words are still counted.
            phrases = Phrases(np.zeros(1, np.uint64), np.full((1, WINDOW_WORDS), 2, np.int64), np.array([WINDOW_WORDS]), [[]])
        if blocks == 1:
            return _search(docs, [id_column], phrases)
        # Rows with equal ids and texts have equal passages.
        keyed = docs.select(F.col(id_column), F.sha2(F.encode("text", "utf-8"), 256).alias("_text_key"), "text")
        part = saved(_search(keyed, [id_column, "_text_key"], phrases), "passages")
        if found is None:
            found = part
            continue
        more = part.where("size(items) > 0").dropDuplicates([id_column, "_text_key"])
        more = more.select(F.col(id_column).alias("_id"), F.col("_text_key").alias("_key"), F.col("spans").alias("_spans"), F.col("items").alias("_items"))
        same = F.col(id_column).eqNullSafe(F.col("_id")) & F.col("_text_key").eqNullSafe(F.col("_key"))
        joined = found.join(more, same, "left")
        spans = F.when(F.col("_spans").isNull(), F.col("spans")).otherwise(_merged(F.concat("spans", "_spans")))
        names = F.when(F.col("_items").isNull(), F.col("items")).otherwise(F.array_sort(F.array_union("items", "_items")))
        found = saved(joined.select(id_column, "_text_key", "n_words", spans.alias("spans"), names.alias("items")), "all-passages")
    return found.drop("_text_key")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what lies between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, end = [], 0
    for first, last in spans:
        kept.append(text[end : words[first][0]])
        end = words[last - 1][1]
    return "".join([*kept, text[end:]])
