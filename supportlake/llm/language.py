"""Language identification for texts that may mix languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4
SLOTS = 1 << 16
SMOOTHING = 0.1
STEPS = 30
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def gram_slots(text: str) -> np.ndarray:
    """Hashed slots of all 4-byte grams of the lower-cased text, with a space at either end."""
    data = np.frombuffer(f"  {text.lower()}  ".encode(errors="replace"), np.uint8).astype(np.uint32)
    code = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        grams: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            grams.setdefault(lang, []).append(gram_slots(text.as_py()))
        for lang, found in grams.items():
            counts[lang] = counts.get(lang, 0) + np.bincount(np.concatenate(found), minlength=SLOTS)
    for lang, found in counts.items():
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(slots), pa.string()),
                                          "slot": pa.array(slots, pa.int32()), "n": pa.array(found[slots], pa.int64())})


@dataclass(frozen=True)
class LanguageModel:
    """Likelihoods of hashed n-grams, a column per language, as shares of each n-gram's highest."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, list[str], list[float]]:
        """Main language, its share, and all languages found with their shares.

        Expectation-maximisation estimates the shares of the languages in the
        text's n-grams. The one with the least share is dropped for as long as that
        costs less likelihood than the penalty on one more free parameter (half the
        logarithm of the number of n-grams).
        """
        if not self.languages or text is None or not _LETTER.search(text):
            return UNKNOWN, 0.0, [], []
        likely = self.likelihoods[gram_slots(text)]
        chosen, shares = np.arange(len(self.languages)), _shares(likely)
        fit, penalty = _fit(likely, shares), 0.5 * np.log(len(likely))
        while len(chosen) > 1:
            rest = np.delete(chosen, int(np.argmin(shares)))
            fewer = _shares(likely[:, rest])
            lower = _fit(likely[:, rest], fewer)
            if fit - lower > penalty:
                break
            chosen, shares, fit = rest, fewer, lower
        order = sorted(range(len(chosen)), key=lambda i: (-shares[i], self.languages[chosen[i]]))
        names, found = [self.languages[chosen[i]] for i in order], [min(1.0, float(shares[i])) for i in order]
        return names[0], found[0], names, found


def _shares(likely: np.ndarray) -> np.ndarray:
    """Maximum-likelihood shares of the mixture's languages, to within about a thousandth."""
    shares = np.full(likely.shape[1], 1 / likely.shape[1], np.float32)
    for _ in range(STEPS):
        before, shares = shares, shares * ((1 / (likely @ shares)) @ likely) / np.float32(len(likely))
        shares /= shares.sum()
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares


def _fit(likely: np.ndarray, shares: np.ndarray) -> float:
    return float(np.log(likely @ shares).sum(dtype=np.float64))


def train_language_model(labelled: DataFrame, per_language: int = 5_000) -> LanguageModel:
    """Learn a model from ``lang, text``; rows without either are left out.

    At most about ``per_language`` different texts of each language count, chosen by
    a hash of the text: enough for stable n-gram counts, and a bound on the work.
    Copies count once, so a language with few different texts keeps them all.
    The model has a row per slot and language, so its size is fixed.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    known = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not known:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32))
    share = F.lit(0.0)
    for lang, n in known.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    counts = (chosen.mapInArrow(_count_batches, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(set(counts["lang"])))
    table = np.full((SLOTS, len(languages)), SMOOTHING)
    table[counts["slot"], counts["lang"].map(languages.index)] += counts["n"]
    table /= table.sum(axis=0)
    return LanguageModel(languages, (table / table.max(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, langs, shares`` for every row of ``docs``, from its whole ``text`` alone.

    ``lang_pred`` is the main language and ``score`` its share of the text;
    ``langs`` and ``shares`` list all languages found. A text that is null or has
    no letter, and any text under a model that learned nothing, is ``und`` with
    score 0. Ties go to the language that comes first by code point.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.likelihoods))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            found = [known.predict(text.as_py()) for text in batch.column(1)]
            pred, score, langs, shares = (list(c) for c in zip(*found, strict=True)) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(pred, pa.string()), pa.array(score, pa.float64()),
                 pa.array(langs, pa.list_(pa.string())), pa.array(shares, pa.list_(pa.float64()))],
                names=["doc_id", "lang_pred", "score", "langs", "shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, langs array<string>, shares array<double>")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose ``text`` has a language: all but those that are ``und``.

    A model that learned nothing cannot tell languages apart; then every text with a letter stays.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast((model.languages, model.likelihoods)), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            kept = [known.predict(t)[0] != UNKNOWN if known.languages else bool(t and _LETTER.search(t)) for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
