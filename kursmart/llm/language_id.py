"""Language of each document from a linear-chain conditional random field over its words.

Every word is labelled with a language by forward-backward, so text that switches language is
judged word by word. A label's evidence comes from the word's affixes, its byte trigrams and
lexicons of words typical of one language; transition weights between the labels of neighbouring
words are learned with them. A document's language is the one with the largest expected share of
its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursmart.llm.words import freeing, row_slices, span_hashes, text_buffer, word_spans

UNDETERMINED = "und"
TRIGRAM_BITS = 16
TRIGRAMS, PREFIXES, SUFFIXES = 0, 1 << TRIGRAM_BITS, 2 << TRIGRAM_BITS
LEXICONS = 3 << TRIGRAM_BITS

# letters keep their value (A-Z as a-z), every other ASCII byte separates words
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row per language, a column per feature
    transitions: np.ndarray  # log weight of label j after label i
    lexicon: np.ndarray  # sorted hashes of the words in a lexicon
    lexicon_language: np.ndarray


def _trigram(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    value = (a.astype(np.uint32) << 16 | b.astype(np.uint32) << 8 | c) * np.uint32(0x9E3779B1)
    return (value >> np.uint32(32 - TRIGRAM_BITS)).astype(np.int64)


@dataclass
class Words:
    """The letter runs of some texts and their features, as flat arrays."""

    first: np.ndarray  # index of each text's first word, one more at the end
    hashes: np.ndarray
    features: np.ndarray
    owner: np.ndarray  # the word of each feature

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        # a blank before each text and at the end, so that no feature reaches into another text
        at = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
        text = np.full(len(data) + len(offsets) + 2, 0x20, np.uint8)
        text[at] = _LETTERS[data]
        edges = offsets + np.arange(len(offsets))
        start, end = word_spans(text, edges)
        inside = np.flatnonzero(text != 0x20)
        owner = np.repeat(np.arange(len(start)), end - start + 1)
        long = np.flatnonzero(end - start >= 2)
        s, e = start[long], end[long]
        return cls(
            np.searchsorted(start, edges, side="left"),
            span_hashes(text, start, end),
            np.concatenate([
                TRIGRAMS + _trigram(text[inside - 1], text[inside], text[inside + 1]),
                PREFIXES + _trigram(text[s], text[s + 1], text[s + 2]),
                SUFFIXES + _trigram(text[e - 2], text[e - 1], text[e]),
            ]),
            np.concatenate([owner, long, long]),
        )

    def add_lexicons(self, lexicon: np.ndarray, language: np.ndarray) -> None:
        if not len(lexicon):
            return
        at = np.minimum(np.searchsorted(lexicon, self.hashes), len(lexicon) - 1)
        known = np.flatnonzero(lexicon[at] == self.hashes)
        self.features = np.concatenate([self.features, LEXICONS + language[at[known]]])
        self.owner = np.concatenate([self.owner, known])

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """exp(sum of feature weights) per word and language, scaled to a largest value of 1."""
        scores = np.stack([np.bincount(self.owner, w[self.features], minlength=len(self.hashes)) for w in weights], axis=1)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60))


def forward_backward(potentials: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights per word, each row scaled to a sum of 1.

    ``starts`` marks the first word of each text: nothing passes from the word before it. All texts
    form one chain that is cut into equal pieces; the pieces' transfer matrices are built side by
    side, joined one after another, and then all pieces are filled in side by side. Very long texts
    thus cost no more per word than short ones.
    """
    n, k = potentials.shape
    width = max(1, int(np.sqrt(n / 4)))
    pieces = -(-n // width)
    p = np.ones((pieces * width, k))
    p[:n] = potentials
    cut = np.ones(pieces * width, dtype=bool)
    cut[:n] = starts
    p = np.ascontiguousarray(p.reshape(pieces, width, k).transpose(1, 0, 2))
    cut = np.ascontiguousarray(cut.reshape(pieces, width).T)[:, :, None]
    a = np.exp(transitions)

    transfer = np.tile(np.eye(k), (pieces, 1, 1))
    for t in range(width):
        step = np.where(cut[t][:, :, None], transfer.sum(axis=2, keepdims=True), (transfer.reshape(-1, k) @ a).reshape(-1, k, k)) * p[t][:, None, :]
        transfer = step / step.sum(axis=(1, 2), keepdims=True)
    into, out = np.full((pieces, k), 1 / k), np.full((pieces, k), 1 / k)
    for i in range(1, pieces):
        v = into[i - 1] @ transfer[i - 1]
        into[i] = v / v.sum()
        v = transfer[pieces - i] @ out[pieces - i]
        out[pieces - i - 1] = v / v.sum()

    forward, backward = np.empty_like(p), np.empty_like(p)
    for t in range(width):
        into = np.where(cut[t], 1.0, into @ a) * p[t]
        into /= into.sum(axis=1, keepdims=True)
        forward[t] = into
    for t in reversed(range(width)):
        backward[t] = out
        v = p[t] * out
        out = np.where(cut[t], 1.0, v @ a.T)
        out /= out.sum(axis=1, keepdims=True)
    flat = lambda x: x.transpose(1, 0, 2).reshape(-1, k)[:n]
    return flat(forward), flat(backward)


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def _lexicons(hashes: np.ndarray, labels: np.ndarray, languages: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words seen three times or more, at least four times in five in one language: the ``size`` most frequent of each."""
    values, at = np.unique(hashes, return_inverse=True)
    counts = np.stack([np.bincount(at, labels == i, minlength=len(values)) for i in range(languages)], axis=1)
    total, best = counts.sum(axis=1), counts.argmax(axis=1)
    typical = (total >= 3) & (counts.max(axis=1) >= 0.8 * total)
    chosen = np.zeros(len(values), dtype=bool)
    for i in range(languages):
        own = np.flatnonzero(typical & (best == i))
        chosen[own[np.argsort(-total[own], kind="stable")[:size]]] = True
    return values[chosen], best[chosen]


def fit(texts: list[str], labels: list[str], passes: int = 6, lexicon_size: int = 2000, seed: int = 7) -> LanguageModel:
    """Learns all weights from texts of known language by gradient ascent on the likelihood of their labels.

    Each training chain strings spans of 5 to 40 words from several texts together, so that changes
    of language occur and their transition weights can be learned.
    """
    languages = sorted(set(labels))
    k = len(languages)
    if not k:
        return LanguageModel([], np.zeros((0, LEXICONS)), np.zeros((0, 0)), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    rng = np.random.default_rng(seed)
    split = [t.encode().split() for t in texts]
    spans = []
    for words, label in zip(split, labels):
        at = 0
        while at < len(words):
            step = int(rng.integers(5, 41))
            spans.append((b" ".join(words[at : at + step]), languages.index(label)))
            at += step
    spans = [spans[i] for i in rng.permutation(len(spans))]

    def block(part):
        data = np.frombuffer(b" ".join(s for s, _ in part) + b" ", np.uint8)
        ends = np.cumsum([len(s) + 1 for s, _ in part])
        words = Words.of(data, np.concatenate([[0], ends]))
        starts = np.zeros(len(words.hashes), dtype=bool)
        starts[words.first[:-1:6][words.first[:-1:6] < len(starts)]] = True  # six spans make a chain
        return words, np.repeat([y for _, y in part], np.diff(words.first)), starts

    blocks = [x for x in (block(spans[i : i + 600]) for i in range(0, len(spans), 600)) if len(x[0].hashes)]
    none = np.zeros(0, np.int64)
    hashes = np.concatenate([none.view(np.uint64), *(words.hashes for words, _, _ in blocks)])
    lexicon, lexicon_language = _lexicons(hashes, np.concatenate([none, *(y for _, y, _ in blocks)]), k, lexicon_size)
    weights, transitions = np.zeros((k, LEXICONS + k)), np.zeros((k, k))
    seen_w, seen_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for words, _, _ in blocks:
        words.add_lexicons(lexicon, lexicon_language)
    for _ in range(passes):
        for words, y, starts in blocks:
            n = len(y)
            p = words.potentials(weights)
            forward, backward = forward_backward(p, starts, transitions)
            miss = -marginals(forward, backward)
            miss[np.arange(n), y] += 1
            grad = np.stack([np.bincount(words.features, miss[words.owner, i], minlength=weights.shape[1]) for i in range(k)]) / n
            grad -= 1e-7 * weights
            inner = np.flatnonzero(~starts)
            pair = forward[inner - 1][:, :, None] * np.exp(transitions) * (p[inner] * backward[inner])[:, None, :]
            expected = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            change = (np.bincount(y[inner - 1] * k + y[inner], minlength=k * k).reshape(k, k) - expected) / n - 1e-4 * transitions
            seen_w += grad**2
            seen_t += change**2
            weights += 0.3 * grad / np.sqrt(seen_w)
            transitions += 0.3 * change / np.sqrt(seen_t)
    return LanguageModel(languages, weights, transitions, lexicon, lexicon_language)


def learn_languages(labelled: DataFrame, per_language: int = 500, span_chars: int = 1500) -> LanguageModel:
    """Fits a model on a bounded sample of a frame with the columns (id long, text, lang).

    At most ``per_language`` documents of each language (those with the smallest hashed id) give one
    span of ``span_chars`` characters each, from a place that depends on the id. Rows without text
    or language are passed over.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    # Of a large language only the low hashes are ranked: four times as many rows as needed, whatever its size.
    # The sizes are as many as the languages, all of which the model holds.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    low = F.xxhash64("id") / float(2**64) + 0.5 <= 4 * per_language / F.col("rows")
    chosen = labelled.select("id", "lang").join(F.broadcast(sizes), "lang").filter(low).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    room = F.greatest(F.length("text") - span_chars, F.lit(0)) + 1
    begin = (F.pmod(F.xxhash64("id", F.lit("span")), room) + 1).cast("int")
    rows = (
        labelled.select("id", "text")
        .join(chosen.select("id", F.col("lang").alias("language")), "id")
        .select("id", "language", F.substring("text", begin, F.lit(span_chars)).alias("span"))
        .collect()
    )
    rows.sort(key=lambda r: (r.language, r.id, r.span))
    return fit([r.span for r in rows], [r.language for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) per row; score is the expected share of words in the predicted language.

    * null texts and texts without a letter are ``und`` with score 0, and so is everything if the
      model knows no language;
    * equal shares go to the language that sorts first;
    * null ids and repeated rows are kept as they are.

    Other columns of ``docs`` are neither read nor returned, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            data, offsets = text_buffer(batch.column(1))
            label, score = np.full(len(lettered), len(names) - 1), np.zeros(len(lettered))
            for a, b in row_slices(offsets) if m.languages else ():
                part = offsets[a : b + 1]
                words = Words.of(data[part[0] : part[-1]], part - part[0])
                n = len(words.hashes)
                if not n:
                    continue
                words.add_lexicons(m.lexicon, m.lexicon_language)
                starts = np.zeros(n, dtype=bool)
                starts[words.first[:-1][words.first[:-1] < n]] = True
                p = marginals(*forward_backward(words.potentials(m.weights), starts, m.transitions))
                total = np.zeros((n + 1, p.shape[1]))
                np.cumsum(p, axis=0, out=total[1:])
                count = np.diff(words.first)
                share = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(count, 1)[:, None]
                known = (count > 0) & lettered[a:b]
                label[a:b][known] = share[known].argmax(axis=1)
                score[a:b][known] = np.clip(share[known].max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[label], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), has_letter.alias("lettered"))
        .mapInArrow(freeing(rows), "id long, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )
