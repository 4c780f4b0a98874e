"""Quality rules from tokeniser fertility: how well a public vocabulary fits a text.

Running text takes about the same number of characters per token and spreads its tokens in
about the same way across a language. Symbol noise, shouting, encoded data and endless
repeats do not, so a document is judged against the middle of its own language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.storage import saved
from cellarflow.llm.vocabularies import load_ranks, partial_character_ids, token_ids, tokenizer_path

SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")
METRICS = {"chars_per_token": 0.08, "byte_share": 0.04, "entropy_ratio": 0.03}  # and the least half width of each band
_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy_ratio double"
)


def word_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows.

    Words are runs without ASCII white space. A line counts as repeated if it has a word and
    equals an earlier one. All occurrences of a repeated window count, the first included.
    """
    data = text.encode()
    words = data.split()
    spaces = sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    symbols = sum(data.count(s) for s in SYMBOLS)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated


def token_measures(ids: np.ndarray, n_chars: int, partial: np.ndarray) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of partial characters and entropy over its largest value."""
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    counts = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = float(-(counts * np.log2(counts)).sum())
    return len(ids), n_chars / len(ids), float(partial[ids].mean()), entropy / np.log2(max(2, len(ids)))


def measure_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Every document's doc_id and lang with its word counts and token measures."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, partial = load_ranks(ranks), partial_character_ids(ranks)
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                text = text or ""
                ids = np.array(token_ids(encoding, text), np.int32)
                rows.append((*word_counts(text), *token_measures(ids, len(text), partial)))
            names = [field.split()[0] for field in _MEASURES.split(", ")]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInPandas(measure, f"doc_id long, lang string, {_MEASURES}")


def judge_fertility(docs: DataFrame, spread: float = 4.0, min_words: int = 50, ranks: str | None = None) -> DataFrame:
    """Measure every document and say which to keep, a row for each row of ``docs``.

    ``base_failed`` marks texts under ``min_words`` words or with over half of their words in
    repeated three-word windows. The others are kept if characters per token, the share of
    tokens that hold only part of a character, and token entropy (over the largest for the
    text's length) all lie within ``spread`` normal deviations of the median, estimated from
    the median absolute deviation, of documents of their language and length class (powers of
    four of the token count). Only texts that pass the base rules shape the bands, and a band
    has a least width, so that a rare language does not reject itself. A NULL language is one
    of its own; a NULL text counts as empty and fails the base rules. ``ranks`` is a rank
    file, by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR.
    """
    measured = saved(measure_documents(docs, ranks or tokenizer_path("byte_bpe_multi_50k.tiktoken")), "fertility")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    size_class = F.floor(F.log2(F.greatest("n_tokens", F.lit(1))) / 2)
    graded = measured.select("*", failed.alias("base_failed"), F.struct("lang", size_class.alias("size")).alias("_band"))
    good = graded.where("not base_failed")
    middle = good.groupBy("_band").agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_middle") for m in METRICS])
    off = {m: F.abs(F.col(m) - F.col(f"{m}_middle")) for m in METRICS}
    widths = good.join(middle, "_band").groupBy("_band").agg(*[F.percentile_approx(o, 0.5, 1000).alias(f"{m}_width") for m, o in off.items()])
    bands = saved(middle.join(widths, "_band"), "fertility-bands")
    inside = F.lit(True)
    for m, least in METRICS.items():
        inside = inside & (off[m] <= F.greatest(F.col(f"{m}_width") * 1.4826 * spread, F.lit(least)))
    return (
        graded.join(bands, "_band", "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select(*measured.columns, "base_failed", "kept")
    )
