"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The features are shares and rates, so they mean the same for short and long texts: words of
an insult lexicon, such words near a second-person word, capitals, exclamation marks and
disguised spellings. The lexicon is a short seed list and the words and word beginnings that
labelled toxic documents use and clean ones do not, in any language the labels cover.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.storage import saved

# Common insults, before anything is learned.
INSULTS = "clown creep disgusting dumb fool garbage idiot jerk loser moron pathetic scum stupid trash ugly worthless".split()
# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = set("you your yours youre du dich dir dein deine euch tu toi ton ta tes vous votre vos tú te ti usted ustedes vosotros".split())
# Digits and signs that stand for letters in disguised spellings.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

PREFIXES = (3, 4, 5, 6, 7)
FEATURES = ("insults", "learned", "aimed", "second_person", "disguised", "capitals", "exclamations", "hits")
_CAPITAL = re.compile("[A-ZÀ-ÖØ-Þ]")
_WORD = re.compile(r"[^\W_]+")
_INNER = re.compile(r"[^\W\d_][^\w\s]*[\d@$!*.\-_]+[^\w\s]*[^\W\d_]")


def word_terms(word: str) -> Iterable[str]:
    """The whole word, marked by a full stop, and its beginnings of three to seven letters."""
    return (f"{word}.", *(word[:k] for k in PREFIXES if k < len(word)))


def _plain_spelling(token: str) -> str:
    return "".join(_WORD.findall(token.translate(LOOKALIKES)))


def text_features(text: str, insults: set[str], learned: set[str], known: dict[str, int]) -> tuple[float, ...]:
    """The values of FEATURES for one text; ``known`` remembers what each token is."""
    n, second, disguised, hits, plain = 0, [], 0, [], 0
    for token in text.lower().split():
        kind = known.get(token)
        if kind is None:
            words = _WORD.findall(token)
            kind = 8 * bool(words) + (not SECOND_PERSON.isdisjoint(words))
            found = any(w in insults for w in words)
            if not found and _INNER.search(token) and _plain_spelling(token) in insults:
                found, kind = True, kind | 16
            kind |= 2 * found + 4 * (found or any(t in learned for w in words for t in word_terms(w)))
            if len(known) > 500_000:
                known.clear()
            known[token] = kind
        if not kind:
            continue
        if kind & 4:
            hits.append(n)
        if kind & 1:
            second.append(n)
        plain += kind >> 1 & 1
        disguised += kind >> 4 & 1
        n += kind >> 3 & 1
    n, letters = max(n, 1), max(len(text), 1)
    aimed = 0
    if hits and second:
        places = set(second)
        aimed = sum(any(h + d in places for d in range(-5, 6)) for h in hits)
    capitals = len(_CAPITAL.findall(text))
    return (plain / n, len(hits) / n, aimed / n, len(second) / n, disguised / n, capitals / letters, text.count("!") / letters, math.log1p(len(hits)))


def _learn_terms(labelled: DataFrame, most: int) -> set[str]:
    """Terms found in several toxic documents and in next to no clean one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORD.findall((text or "").lower()))
                seen[toxic].update({t for w in words for t in word_terms(w)})
        for toxic, counts in seen.items():
            yield pd.DataFrame({"term": pd.Series(list(counts), dtype=object), "clean": [0 if toxic else c for c in counts.values()], "toxic": [c if toxic else 0 for c in counts.values()]})

    rows = labelled.select("text", F.col("toxic").cast("int"))
    share = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (share[0] or 0) + 1, (share[1] or 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    terms = rows.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    least = max(3, toxic // 100)
    return {r.term for r in terms.where((F.col("toxic") >= least) & (odds > 3)).orderBy(odds.desc(), "term").limit(most).collect()}


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Callable[[Column], Column] = lambda doc_id: F.lit(True),
    label_rows: int = 20_000,
    terms: int = 5_000,
    trees: int = 20,
) -> DataFrame:
    """Give every document a toxicity score from 0 to 1, a row for each row of ``docs``.

    ``labels`` has doc_id and toxic (0 or 1); ``learn_from`` says which doc_ids may be learned
    from. At most ``label_rows`` of those, drawn by a hash, are used: a quarter of them to
    calibrate, the others for the lexicon (at most ``terms`` learned terms) and the ``trees``.
    A score of 0.5 or more means that toxic is likelier than not. Only the text is looked at:
    NULL, empty and wordless texts have no insults and score accordingly low. Labels that are
    NULL or have no document are left out; without labels of both kinds every score is the
    share of insults in the text's words.

    Returns doc_id and score.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).where("toxic in (0, 1)").where(learn_from(F.col("doc_id")))
    sample = saved(usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(label_rows), "toxicity-labels")
    to_calibrate = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(6)), F.lit(4)) == 0
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    insults, learned = set(INSULTS), _learn_terms(labelled.where(~to_calibrate), terms)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            rows = [text_features(text or "", insults, learned, known) for text in batch["text"]]
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=list(FEATURES))], axis=1)

    schema = "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    measured = lambda rows: VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows.select(F.col("doc_id").cast("long"), "text").mapInPandas(measure, schema)
    )
    known = saved(measured(labelled).join(F.broadcast(sample), "doc_id"), "toxicity-features")
    kinds = {(r.calibrate, r.toxic) for r in known.select(to_calibrate.alias("calibrate"), "toxic").distinct().collect()}
    if len({toxic for calibrate, toxic in kinds if not calibrate}) < 2:
        return measured(docs).select("doc_id", F.col("insults").alias("score"))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, stepSize=0.2, seed=7).fit(known.where(~to_calibrate))
    chance = lambda rows: model.transform(rows).withColumn("chance", vector_to_array("probability")[1])
    scored = chance(measured(docs))
    if len(kinds) < 4:
        return scored.select("doc_id", F.col("chance").alias("score"))
    isotonic = IsotonicRegression(labelCol="toxic", featuresCol="chance", predictionCol="score").fit(chance(known.where(to_calibrate)))
    return isotonic.transform(scored).select("doc_id", "score")
