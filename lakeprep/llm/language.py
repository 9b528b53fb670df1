"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read a text's UTF-8 bytes, one forwards and one
backwards, and label every byte with language probabilities. A document's
probabilities are the mean over all of its bytes. The network is trained here,
on labelled passages, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.wordhash import utf8_slabs

UNITS = 6
STEPS = 96
TRAINING_ROUNDS = 300
PASSAGES_PER_LANGUAGE = 400
PASSAGE_CHARS = 384
UNKNOWN = "und"


def windows(data: np.ndarray, at: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows into windows of ``steps`` bytes.

    Returns the bytes (steps x windows, 0 where a row has ended), which of them
    are part of a row, and the row of each window.
    """
    lengths = np.diff(at)
    count = -(-lengths // steps)
    row = np.repeat(np.arange(len(lengths)), count)
    first = np.cumsum(count) - count
    start = at[row] + (np.arange(len(row)) - first[row]) * steps
    place = start + np.arange(steps)[:, None]
    real = place < at[row + 1]
    return np.where(real, data[np.minimum(place, max(len(data) - 1, 0))] if len(data) else 0, 0).astype(np.intp), real, row


class ByteTagger:
    """Weights of the network, one set per direction.

    Arrays have units before windows, so each step works on long rows.
    """

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 1):
        draw = np.random.default_rng(seed).standard_normal
        self.languages, self.units = languages, units
        gates = lambda *shape: (draw(shape) / np.sqrt(units)).astype(np.float32)
        # Per direction and byte: inputs of update gate, reset gate and candidate.
        self.weights = {"inputs": gates(2, 256, 3 * units), "states": gates(2, 3 * units, units), "labels": gates(2, len(languages), units), "bias": np.zeros((len(languages), 1), np.float32)}

    def _forward(self, chars: np.ndarray, way: int, scores: np.ndarray, keep: list | None = None) -> None:
        """Add one direction's label scores of each byte; ``keep`` gets what backpropagation needs."""
        n, (inputs, states, labels) = self.units, (self.weights[k][way] for k in ("inputs", "states", "labels"))
        state = np.zeros((n, chars.shape[1]), np.float32)
        x, u = np.empty((chars.shape[1], 3 * n), np.float32), np.empty((3 * n, chars.shape[1]), np.float32)
        for t in range(len(chars))[:: -1 if way else 1]:
            np.take(inputs, chars[t], axis=0, out=x, mode="clip")
            np.matmul(states, state, out=u)
            gate = u[: 2 * n] + x.T[: 2 * n]
            gate *= 0.5
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            update, reset = gate[:n], gate[n:]
            new = reset * u[2 * n :]
            new += x.T[2 * n :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, state, update, reset, u[2 * n :].copy(), new))
            state = state - new
            state *= update
            state += new
            scores[t] += labels @ state

    def label(self, chars: np.ndarray, keep: tuple[list, list] = (None, None)) -> np.ndarray:
        """Language probabilities of every byte (steps x languages x windows)."""
        p = np.empty((len(chars), len(self.languages), chars.shape[1]), np.float32)
        p[:] = self.weights["bias"]
        for way in (0, 1):
            self._forward(chars, way, p, keep[way])
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p

    def gradients(self, chars: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all bytes, and its gradients."""
        n, keep = self.units, ([], [])
        p = self.label(chars, keep)
        columns = np.arange(chars.shape[1])
        loss = -float((np.log(p[:, wanted, columns] + 1e-9) * real).sum() / real.sum())
        p[:, wanted, columns] -= 1
        p *= (real / real.sum())[:, None]
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["bias"] = p.sum(axis=(0, 2))[:, None]
        for way in (0, 1):
            states, labels = self.weights["states"][way], self.weights["labels"][way]
            back = np.zeros((n, chars.shape[1]), np.float32)
            d_inputs = np.empty((3 * n, *chars.shape), np.float32)
            for t, before, update, reset, inner, new in reversed(keep[way]):
                after = update * before + (1 - update) * new
                grads["labels"][way] += p[t] @ after.T
                back = back + labels.T @ p[t]
                d_new = back * (1 - update) * (1 - new * new)
                d_update = back * (before - new) * update * (1 - update)
                d_reset = d_new * inner * reset * (1 - reset)
                d_states = np.vstack((d_update, d_reset, d_new * reset))
                d_inputs[:, t] = np.vstack((d_update, d_reset, d_new))
                grads["states"][way] += d_states @ before.T
                back = back * update + states.T @ d_states
            for unit, d in enumerate(d_inputs):
                grads["inputs"][way][:, unit] = np.bincount(chars.ravel(), d.ravel(), minlength=256)
        return loss, grads

    def train(self, chars: np.ndarray, real: np.ndarray, wanted: np.ndarray, rounds: int = TRAINING_ROUNDS, batch: int = 128, seed: int = 1) -> ByteTagger:
        """Adam with a falling rate on random windows, each language equally often."""
        rng = np.random.default_rng(seed)
        share = 1 / np.bincount(wanted, minlength=len(self.languages))[wanted]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for i in range(1, rounds + 1):
            pick = rng.choice(len(wanted), batch, p=share / share.sum())
            _, grads = self.gradients(chars[:, pick], real[:, pick], wanted[pick])
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g / max(1.0, norm)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = 0.03 * (1 - i / (rounds + 1)) + 1e-4
                self.weights[k] -= (rate * (first[k] / (1 - 0.9**i)) / (np.sqrt(second[k] / (1 - 0.99**i)) + 1e-8)).astype(np.float32)
        return self

    def documents(self, data: np.ndarray, at: np.ndarray, at_once: int = 2048) -> np.ndarray:
        """Mean probabilities over all bytes of each row."""
        chars, real, row = windows(data, at)
        total = np.zeros((len(at) - 1, len(self.languages)))
        for i in range(0, len(row), at_once):
            part = slice(i, i + at_once)
            p = self.label(chars[:, part])
            p *= real[:, None, part]
            np.add.at(total, row[part], p.sum(axis=0).T)
        return total / np.maximum(np.diff(at), 1)[:, None]


def passages(documents: DataFrame, usable: Column, per_language: int = PASSAGES_PER_LANGUAGE) -> DataFrame:
    """``lang`` and a passage of the ``per_language`` usable documents of each language with the lowest hashes."""
    order = F.xxhash64("doc_id", F.lit("language"))
    by_hash = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = documents.where(usable & F.col("lang").isNotNull()).select("doc_id", "lang", order.alias("order"))
    chosen = chosen.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language).select("doc_id", "lang").distinct()
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    # The chosen ids are bounded by per_language times the number of languages.
    return documents.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("doc_id", "lang", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("text"))


def trained_on(labelled: DataFrame) -> ByteTagger | None:
    """A network for the languages of a bounded table of passages; None if it has no text."""
    rows = sorted((r.lang, r.doc_id, r.text) for r in labelled.where("length(text) > 0 AND doc_id IS NOT NULL").toLocalIterator())
    languages = sorted({lang for lang, _, _ in rows})
    if not languages:
        return None
    ((_, data, at),) = utf8_slabs(pa.array([text for *_, text in rows]), 1 << 40)
    chars, real, row = windows(data, at)
    return ByteTagger(languages).train(chars, real, np.array([languages.index(lang) for lang, *_ in rows])[row])


def _predict(tagger: ByteTagger | None):
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            for row, data, at in utf8_slabs(batch.column("text")):
                n = len(at) - 1
                p = tagger.documents(data, at) if tagger else np.zeros((n, 1))
                names = np.array(tagger.languages if tagger else [UNKNOWN], object)[p.argmax(axis=1)]
                known = letters[row : row + n].astype(bool)
                columns = [batch.column("doc_id").slice(row, n).cast(pa.int64()), pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, np.minimum(p.max(axis=1), 1), 0.0))]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def identify_languages(documents: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Predict the language of every document from its whole text.

    ``documents``: ``doc_id``, ``text``, ``lang``. The network learns from at most
    ``PASSAGES_PER_LANGUAGE`` rows per language for which ``learn_from`` holds.
    Returns ``doc_id``, ``lang_pred`` and ``score``, its probability. Texts that are
    null or without letters are ``und`` with score 0, and so is everything if no
    row could be learned from.
    """
    tagger = trained_on(passages(documents, F.lit(True) if learn_from is None else learn_from))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", letters.alias("letters")).mapInArrow(_predict(tagger), "doc_id long, lang_pred string, score double")
