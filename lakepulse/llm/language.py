"""Nearest-centroid language identification.

A text becomes a unit vector of TF-IDF weights over hashed letter trigrams.  Every language is
described by several centroids, found by clustering a sample of its texts, and a text takes the
language of the centroid with the largest cosine.  Each centroid knows how near its own texts
lie; a text much further away is rejected, and one somewhat further away if a second language is
nearly as near.  A text in a language that was not learned resembles all others a little, while an
odd or short text in a learned one still resembles that one most.

Document frequencies cover all labelled texts.  Only the clustering uses a sample, of about
``SAMPLE_TEXTS`` texts per language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textdata import row_share, slices, text_bytes

FEATURES = 4096
CENTROIDS = 4
SAMPLE_TEXTS = 1000
# A text is rejected below this share of the similarity that 99% of a centroid's texts reach.  Short
# texts hold few of a centroid's trigrams, so below FULL_BYTES the bound falls with the root of the
# length, as their similarity does.
REJECT_SHARE = 0.2
FULL_BYTES = 1000
# Below this share a text is rejected too if a second language reaches RIVAL_SHARE of its similarity.
DOUBT_SHARE = 0.8
RIVAL_SHARE = 0.5
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Inverse document frequencies, and per centroid its language, vector and least similarity."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def _letters() -> np.ndarray:
    """Maps bytes to lower case; what is neither a letter nor beyond ASCII becomes a space."""
    table = np.full(256, 32, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalpha():
            table[b] = ord(chr(b).lower()) if b < 128 else b
    return table


LETTERS = _letters()


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of each text's hashed letter trigrams, one row per text."""
    data, starts, lengths = text_bytes(texts)
    if not len(data):
        return np.zeros((len(texts), FEATURES), np.float32)
    plain = LETTERS[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    plain[capital] += 32  # accented Latin capitals
    row = np.repeat(np.arange(len(texts)), lengths)
    code = plain[:-2].astype(np.uint32) << 16 | plain[1:-1].astype(np.uint32) << 8 | plain[2:]
    inside = (row[:-2] == row[2:]) & (code != 0x202020) & (plain[1:-1] != 32)
    slot = (code[inside] * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(row[:-2][inside] * FEATURES + slot, minlength=len(texts) * FEATURES)
    return counts.reshape(len(texts), FEATURES).astype(np.float32)


def unit_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without letters gives zeros."""
    weights = np.sqrt(trigram_counts(texts)) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def _frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    def count(batches):
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for part in slices(batches):
            seen += (trigram_counts(part["text"]) > 0).sum(axis=0)
            rows += part.num_rows
        yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, FEATURES, dtype=np.int32), "n": np.concatenate([[rows], seen])})

    found = labelled.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(FEATURES + 1, np.int64)
    for r in found:
        totals[r["slot"]] = r["n"]  # slot -1, the number of texts, comes last
    return totals[:-1], int(totals[-1])


def _cluster(vectors: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from texts far from those chosen before."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(centroids - 1):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centres = np.array(chosen)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        for k in np.unique(nearest):
            centres[k] = vectors[nearest == k].mean(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def train(labelled: DataFrame, centroids: int = CENTROIDS, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learns from rows of ``text, lang``; rows without a language or a text teach nothing."""
    labelled = labelled.select(*[c for c in ("doc_id", "text", "lang") if c in labelled.columns]).where(F.col("lang").isNotNull() & (F.length("text") > 0))
    seen, rows = _frequencies(labelled)
    idf = np.log((1 + rows) / (1 + seen)).astype(np.float32) + 0.1
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}

    def describe(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        vectors = np.vstack([unit_vectors(p["text"], idf) for p in slices(table.to_batches())])
        vectors = vectors[np.linalg.norm(vectors, axis=1) > 0]
        if not len(vectors):
            return pa.table({"lang": pa.array([], pa.string()), "centroid": pa.array([], pa.list_(pa.float32())), "floor": pa.array([], pa.float64())})
        centres = _cluster(vectors, min(centroids, len(vectors)))
        nearness = vectors @ centres.T
        nearest = np.argmax(nearness, axis=1)
        used = np.unique(nearest)
        return pa.table({
            "lang": [key[0].as_py()] * len(used),
            "centroid": pa.array(list(centres[used]), pa.list_(pa.float32())),
            "floor": [float(np.quantile(nearness[nearest == k, k], 0.01)) for k in used],
        })

    sample = None
    for lang, n in sorted(sizes.items()):
        part = labelled.where((F.col("lang") == lang) & row_share(labelled, sample_texts, n)).select("text", "lang")
        sample = part if sample is None else sample.unionAll(part)
    if sample is None:
        return LanguageModel(idf, [], np.zeros((0, FEATURES), np.float32), np.zeros(0))
    found = sample.groupBy("lang").applyInArrow(describe, "lang string, centroid array<float>, floor double").collect()
    found.sort(key=lambda r: (r["lang"], r["floor"]))
    return LanguageModel(idf, [r["lang"] for r in found], np.array([r["centroid"] for r in found], np.float32).reshape(-1, FEATURES), np.array([r["floor"] for r in found]))


def identify(docs: DataFrame, model: LanguageModel, reject_share: float = REJECT_SHARE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    Texts that are null or hold no letter, and all texts under a model that learned nothing,
    are ``und`` with score 0 and rejected.  Under a model of one language distance alone decides.  Other columns pass through; an own column named
    like a result is replaced.  Whole texts are read, whatever their length.
    """
    results = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    own = [f for f in docs.schema.fields if f.name not in results]
    docs = docs.select(*[f.name for f in own])
    spoken = np.unique(model.languages, return_inverse=True)[1]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in own] + [f"{n} {t}" for n, t in results.items()])

    def predict(batches):
        for part in slices(batches):
            near = unit_vectors(part["text"], model.idf) @ model.centroids.T
            known = has_letter(part["text"]) & (len(model.languages) > 0)
            best = near.argmax(axis=1) if near.shape[1] else np.zeros(part.num_rows, np.int64)
            score = np.where(known, np.clip(near.max(axis=1, initial=0.0), 0, 1), 0.0)
            floors = model.floors[best] if len(model.floors) else np.zeros(part.num_rows)
            floors = floors * np.sqrt(np.minimum(text_bytes(part["text"])[2] / FULL_BYTES, 1))
            rival = np.where(spoken == spoken[best][:, None], 0, near).max(axis=1) if len(set(model.languages)) > 1 else score
            far = (score < reject_share * floors) | (score < DOUBT_SHARE * floors) & (rival >= RIVAL_SHARE * score)
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(score.astype(np.float64)), pa.array(~known | far)],
                names=[*part.schema.names, *results],
            )

    return docs.mapInArrow(predict, schema)
