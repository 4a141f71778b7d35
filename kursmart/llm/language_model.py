"""Language-model scores of whole documents: self-attention over subwords beside a word-count base.

Both learn from all training documents in Spark. The attention model takes its id classes and shares
from counts over all of them; its weights start from a small sample and then move with every text,
summed over the tasks. The base counts every word; documents then meet those counts in two ways: the most frequent words,
a table of bounded size, are looked up where the text is read, and only the other words are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.llm.attention import NEIGHBOUR_CELLS, AttentionModel, begin, fit, frequent_columns, group_ids, neighbour_keys
from kursmart.llm.subwords import subword_encoder
from kursmart.llm.words import lower_case, row_slices, text_buffer, word_hashes
from kursmart.session import materialize


def _sequences(encoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ids between a start and an end id, and the bounds of the texts."""
    ids, bounds = encoder.encode(data, offsets)
    texts = np.arange(len(bounds) - 1)
    out = np.empty(len(ids) + 2 * len(texts), np.int64)
    first, last = bounds[:-1] + 2 * texts, bounds[1:] + 2 * texts + 1
    inner = np.ones(len(out), dtype=bool)
    inner[first] = inner[last] = False
    size = encoder.tokenizer.get_vocab_size()
    out[first], out[last], out[inner] = size - 2, size - 1, ids  # the vocabulary ends with its start and end ids
    return out, np.append(first, len(out))


def _id_kind(encoder) -> np.dtype:
    """The smallest kind of number that holds every id."""
    return np.min_scalar_type(encoder.tokenizer.get_vocab_size() - 1)


def _stored(ids: np.ndarray, bounds: np.ndarray, kind: np.dtype) -> pa.Array:
    """Each sequence of ids as one binary value."""
    buffers = [None, pa.py_buffer((bounds * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _encoded(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """(id, length, ids): the bytes of each text, and its sequence of ids."""

    def encode(batches):
        encoder = subword_encoder(tokenizer_path)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in row_slices(offsets):
                found = _sequences(encoder, lower_case(data[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a])
                columns = [batch.column(0)[a:b], pa.array(np.diff(offsets[a : b + 1])), _stored(*found, _id_kind(encoder))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "length", "ids"])

    return texts.select("id", "text").mapInArrow(encode, "id long, length long, ids binary")


def _id_slices(batches, kind: np.dtype):
    """The sequences of ids in Arrow batches (length, ids), a slice of texts at a time."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        for a, b in row_slices(np.append(0, np.cumsum(batch.column(0).to_numpy()))):
            yield data[offsets[a] : offsets[b]].view(kind).astype(np.int64), (offsets[a : b + 1] - offsets[a]) // kind.itemsize


def _occurrences(encoded: DataFrame, kind: np.dtype, keys_of, size: int) -> np.ndarray:
    """How often each key below ``size`` occurs in what ``keys_of`` makes of the ids of all texts."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for ids, bounds in _id_slices(batches, kind):
            found, n = np.unique(keys_of(ids, bounds), return_counts=True)
            total[found] += n
        found = np.flatnonzero(total)
        for at in range(0, len(found), 1 << 18):
            keys = found[at : at + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total[keys])], ["key", "n"])

    summed = encoded.select("length", "ids").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[summed["key"].to_numpy()] = summed["n"].to_numpy()
    return out


def _moved(model: AttentionModel, seen: dict[str, np.ndarray], encoded: DataFrame, kind: np.dtype, turn: int) -> AttentionModel:
    """The model after every task has fitted it to its texts.

    A weight moves by the mean of its moves in the tasks, each counting as often as it was used there.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((model, seen))
    size = model.embedding.shape[1]
    names = [f"w{i}" for i in range(size)]

    def moves(batches):
        start, steps = shared.value
        before = start.weight_rows()
        own, steps = start.with_weight_rows(before), {k: v.copy() for k, v in steps.items()}
        uses = np.zeros(len(before), np.int64)
        for ids, bounds in _id_slices(batches, kind):
            fit(own, steps, ids, bounds, range(turn, turn + 1))
            uses[: len(own.embedding)] += np.bincount(ids, minlength=len(own.embedding))
            uses[len(own.embedding) :] += len(ids)
        row = np.flatnonzero(uses)
        change = (own.weight_rows()[row].astype(np.float64) - before[row]) * uses[row, None]
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(uses[row]), *map(pa.array, change.T.copy())], ["row", "n", *names])

    schema = ", ".join(["row long", "n long", *(f"{n} double" for n in names)])
    summed = encoded.select("length", "ids").mapInArrow(moves, schema).groupBy("row").agg(*(F.sum(n).alias(n) for n in ["n", *names])).toArrow()
    rows = model.weight_rows().astype(np.float64)
    rows[summed["row"].to_numpy()] += np.stack([summed[n].to_numpy() for n in names], axis=1) / summed["n"].to_numpy()[:, None]
    shared.unpersist()
    return model.with_weight_rows(rows)


def learn_model(rows: DataFrame, tokenizer_path: str, sample: int = 4000, span_chars: int = 1500, rounds: int = 4) -> AttentionModel:
    """Fits the model to the texts of all rows (id long, text).

    Classes and shares of ids come from counts over all texts. The weights start from one span of
    ``span_chars`` characters from each of at most ``sample`` rows: those with the smallest hashed
    ids, each from a place that depends on its id. Then every text is used whole in one of
    ``rounds`` rounds, between which the tasks share what they learned. The ids of all texts are
    found once and stored in the checkpoint folder, about as large as the texts. How rows are spread over
    tasks therefore has a small influence on the weights.
    """
    texts = rows.filter("text is not null")
    return _learned(texts, materialize(_encoded(texts, tokenizer_path)), tokenizer_path, sample, span_chars, rounds)


def _learned(texts: DataFrame, encoded: DataFrame, tokenizer_path: str, sample: int = 4000, span_chars: int = 1500, rounds: int = 4) -> AttentionModel:
    """``learn_model`` for texts whose ids (id, length, ids) are stored already."""
    encoder = subword_encoder(tokenizer_path)
    vocabulary, kind = encoder.tokenizer.get_vocab_size(), _id_kind(encoder)
    counts = _occurrences(encoded, kind, lambda ids, bounds: ids, vocabulary)
    column = frequent_columns(counts)
    near = _occurrences(encoded, kind, lambda ids, bounds: neighbour_keys(ids, bounds, column), vocabulary * NEIGHBOUR_CELLS)
    model, seen = begin(vocabulary, group_ids(counts, near))
    del near
    chosen = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)
    room = F.greatest(F.length("text") - span_chars, F.lit(0)) + 1
    first = (F.pmod(F.xxhash64("id", F.lit("span")), room) + 1).cast("int")
    spans = texts.join(chosen, "id").select("id", F.substring("text", first, F.lit(span_chars)).alias("span")).collect()
    if not spans:
        return model
    spans.sort(key=lambda r: (r.id is None, r.id, r.span or ""))
    data, offsets = text_buffer(pa.array([r.span for r in spans], pa.string()))
    fit(model, seen, *_sequences(encoder, lower_case(data), offsets), range(3))
    for number in range(rounds):
        part = encoded.filter(F.pmod(F.xxhash64("id", F.lit("round")), F.lit(rounds)) == number)
        model = _moved(model, seen, part, kind, 3 + number)
    return model


def word_counts(rows: DataFrame, kept_words: int = 400_000) -> DataFrame:
    """(word, n) over all texts of a frame (id, text): hashed words in lower case and how often they occur.

    Every task adds up to ``kept_words`` different words before it hands them on.
    """

    def count(batches):
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0

        def merge():
            nonlocal words, counts, waiting, size
            words, at = np.unique(np.concatenate([words, *(w for w, _ in waiting)]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, *(n for _, n in waiting)]), minlength=len(words)).astype(np.int64)
            waiting, size = [], 0

        def out():
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in row_slices(offsets, 1 << 20):
                part = offsets[a : b + 1]
                found, n = np.unique(word_hashes(lower_case(data[part[0] : part[-1]]), part - part[0])[0], return_counts=True)
                waiting.append((found, n))
                size += len(found)
                if size > kept_words:
                    merge()
                if len(words) > kept_words:
                    yield out()
                    words, counts = words[:0], counts[:0]
        merge()
        yield out()

    return rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The smallest count (a power of 2**(1/4), rounded up) that at most ``most`` words reach."""
    step = F.floor(F.log2("n") * 4)
    reached = 0
    level = None
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a few hundred rows at most
        reached += r["count"]
        if reached > most:
            break
        level = r.step
    return int(np.ceil(2 ** (level / 4) - 1e-9)) if level is not None else 1 << 62


def score_documents(
    docs: DataFrame,
    tokenizer_path: str,
    is_training: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_words: int = 1 << 17,
    smoothing: float = 0.1,
) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) per row; scores are log10 probabilities of whole texts.

    Tokens are the words in lower case and one end per text. ``base_score`` adds up smoothed
    shares of the training tokens; ``n_known`` tokens occur in them. Both learn from the rows for
    which the SQL condition ``is_training`` over the column ``id`` holds.

    * null, empty and blank texts consist of their end;
    * without training rows every token is unknown and the attention model is left as it began;
    * null ids and repeated rows are kept as they are.

    Other columns of ``docs`` are neither read nor returned.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    training = rows.filter(is_training)
    counts = materialize(word_counts(training))
    words, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    ends = training.count()
    total, known_tokens = (words or 0) + ends, distinct + (ends > 0)
    divisor = total + smoothing * (known_tokens + 1)
    log_share = lambda n: np.log10((n + smoothing) / divisor)
    least = _least_frequent(counts, frequent_words)
    frequent = counts.filter(F.col("n") >= least).toPandas()
    keys = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    shares = context.broadcast((keys[order], log_share(frequent["n"].to_numpy(np.float64)[order])))
    end_score = float(log_share(ends))

    def read(batches):
        frequent_keys, log_shares = shares.value
        encoder = subword_encoder(tokenizer_path)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            missing = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            for a, b in row_slices(offsets):
                part = offsets[a : b + 1] - offsets[a]
                text = lower_case(data[offsets[a] : offsets[b]])
                hashes, first = word_hashes(text, part)
                owner = np.repeat(np.arange(b - a), np.diff(first))
                if len(frequent_keys):
                    at = np.minimum(np.searchsorted(frequent_keys, hashes), len(frequent_keys) - 1)
                    hit = frequent_keys[at] == hashes
                    base = np.bincount(owner[hit], log_shares[at[hit]], minlength=b - a)
                else:
                    hit, base = np.zeros(len(hashes), dtype=bool), np.zeros(b - a)
                known = np.bincount(owner[hit], minlength=b - a)
                rare = np.bincount(owner[~hit], minlength=b - a)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32), hashes[~hit].view(np.int64))
                ids = _stored(*_sequences(encoder, text, part), _id_kind(encoder))
                columns = [batch.column(0)[a:b], np.diff(first), known, base, lists, pa.array(np.diff(part), mask=missing[a:b]), ids]
                names = ["id", "words", "known", "base", "rare", "length", "ids"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    schema = "id long, words long, known long, base double, rare array<long>, length long, ids binary"
    texts = materialize(rows.mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()))
    learned = _learned(training.filter("text is not null"), texts.filter(is_training).filter("length is not null"), tokenizer_path)
    model = context.broadcast(learned)

    def score(batches):
        tables = model.value.tables()
        kind = _id_kind(subword_encoder(tokenizer_path))
        for batch in batches:
            values = [model.value.score(*part, tables) / np.log(10) for part in _id_slices([batch], kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(np.concatenate([np.zeros(0), *values]))], [*batch.schema.names[2:], "score"])

    kept = texts.select(F.coalesce("length", F.lit(0)), "ids", "row", "id", "words", "known", "base", F.size("rare").alias("others"))
    scored = materialize(kept.mapInArrow(score, "row long, id long, words long, known long, base double, others int, score double"))
    joined = (
        texts.select("row", F.explode("rare").alias("word"))
        .join(counts.filter(F.col("n") < least), "word")
        .groupBy("row")
        .agg(F.count("*").alias("found"), F.sum(F.log10((F.col("n") + smoothing) / divisor)).alias("found_base"))
    )
    found = F.coalesce("found", F.lit(0))
    unknown = (F.col("others") - found) * float(log_share(0)) if divisor else F.lit(0.0)
    return scored.join(joined, "row", "left").select(
        F.col("id").alias(id_col),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + found + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("found_base", F.lit(0.0)) + unknown + end_score).alias("base_score"),
        "score",
    )
