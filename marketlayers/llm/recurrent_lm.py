"""A gated recurrent language model in numpy, trained and applied by Spark tasks.

The model predicts each word from all before it in its document. Its output softmax has two factors:
the class of the word, then the word within the class. Training cuts back-propagation at the edge of
a window but carries the state on, and so does scoring, which yields the likelihood of whole
documents however long they are.

Every group of documents trains its own copy from the common weights; the copies are averaged by
their words in a tree of partial averages, twice, each time on other documents. Words outside the
vocabulary are one entry of it, shared out by their smoothed counts, so the model gives every text a
proper probability.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.columns import stored
from marketlayers.llm.super_windows import GROUP_BYTES, text_bytes

#: Classes at least and at most. A class has as many words as there are classes; together they are the
#: vocabulary, with the end of a text and the rare words. Its entries fit in 16 bits, its weights in a few MB.
CLASSES = 32, 128
END, RARE = 0, 1
#: Words of a document between two cuts of back-propagation, and documents side by side.
STEPS, STREAMS = 16, 512
RATE = 0.01
#: Added to every count.
SMOOTH = 0.1
#: Weights averaged by one task.
FAN = 16

Weights = dict[str, np.ndarray]


def classes_for(kinds: int) -> int:
    """How many classes suit so many distinct words: the vocabulary grows with their square root."""
    return int(np.clip(2 * kinds ** 0.25, *CLASSES))


def shapes(classes: int) -> dict[str, tuple[int, ...]]:
    """The shapes of a model's weights. Its state grows with the vocabulary."""
    hidden = classes // 5
    return {"inputs": (classes * classes, 3 * hidden), "state": (hidden, 3 * hidden), "classes": (hidden, classes),
            "class_bias": (classes,), "words": (classes, hidden, classes), "word_bias": (classes, classes)}


def fresh_weights(counts: np.ndarray) -> Weights:
    """Small random weights; the biases start from the counts of the vocabulary's entries."""
    rng = np.random.default_rng(0)
    classes = math.isqrt(len(counts))
    weights = {k: (rng.standard_normal(shape) * 0.1).astype(np.float32) for k, shape in shapes(classes).items()}
    table = np.maximum(counts / counts.sum(), 1e-12).reshape(classes, classes)
    weights["class_bias"] = np.log(table.sum(axis=1)).astype(np.float32)
    weights["word_bias"] = np.log(table).astype(np.float32)
    return weights


def packed(weights: Weights) -> bytes:
    return b"".join(x.astype("<f4").tobytes() for x in weights.values())


def unpacked(data: bytes, classes: int) -> Weights:
    own = shapes(classes)
    parts = np.split(np.frombuffer(data, "<f4").copy(), np.cumsum([math.prod(shape) for shape in own.values()])[:-1])
    return {k: part.reshape(shape) for (k, shape), part in zip(own.items(), parts)}


def streams(texts: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts (entries, each with its end) one after another in ``count`` columns of even length.

    Returns the entries, -1 where a column is over, and the text of each.
    """
    columns: list[list[int]] = [[] for _ in range(count)]
    heap = [(0, k) for k in range(count)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, k = heap[0]
        columns[k].append(i)
        heapq.heapreplace(heap, (length + len(texts[i]), k))
    # The longest columns come first, so that those that are over can be left out.
    columns = [columns[k] for _, k in sorted(heap, reverse=True)]
    entries = np.full((max(length for length, _ in heap), count), -1, np.int16)
    owner = np.zeros(entries.shape, np.int32)
    for k, own in enumerate(columns):
        if own:
            column = np.concatenate([texts[i] for i in own])
            entries[:len(column), k] = column
            owner[:len(column), k] = np.repeat(own, [len(texts[i]) for i in own])
    return entries, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def run_states(weights: Weights, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States (steps x hidden x streams) after reading the entries ``before`` (steps x streams).

    Also returns what learning needs of each step. A text starts from zero, after the end of another.
    """
    hidden = len(state)
    states, kept = np.empty((len(before), hidden, before.shape[1]), state.dtype), []
    inputs = np.ascontiguousarray(weights["inputs"][before].transpose(0, 2, 1))
    by_state = np.ascontiguousarray(weights["state"].T)
    for t, entry in enumerate(before):
        state = state * (entry != END)
        own = by_state @ state
        gates = _sigmoid(inputs[t, :2 * hidden] + own[:2 * hidden])
        keep, use = gates[:hidden], gates[hidden:]
        new = np.tanh(inputs[t, 2 * hidden:] + use * own[2 * hidden:])
        kept.append((state, keep, use, new, own[2 * hidden:]))
        state = states[t] = new + keep * (state - new)
    return states, kept


def _pick(logits: np.ndarray, entry: np.ndarray, slopes: bool, large: bool) -> np.ndarray:
    """Log probability of one entry in each column. Overwrites ``logits``, with its slopes by them if asked.

    ``large`` tells whether the exponentials of the logits may not fit.
    """
    columns = np.arange(len(entry))
    if large:
        logits -= logits.max(axis=0)
    chosen = logits[entry, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if slopes:
        logits *= -1 / total
        logits[entry, columns] += 1
    return chosen - np.log(total)


def predict(weights: Weights, states: np.ndarray, entries: np.ndarray,
            gradient: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each entry after each state (a column of ``states``).

    If ``gradient`` is given, it gets the slopes by the weights; those by the states are returned.
    """
    order = np.argsort(entries, kind="stable")
    hidden, classes = len(states), len(weights["class_bias"])
    # The biases are the weights of one more state, which is always 1.
    states, entries = np.concatenate((states[:, order], np.ones((1, len(order)), states.dtype))), entries[order]
    by_class = np.concatenate((weights["classes"], weights["class_bias"][None]))
    by_word = np.concatenate((weights["words"], weights["word_bias"][:, None]), axis=1)
    # No state is beyond 1, so this bounds the logits.
    large = max(np.abs(by_class).sum(axis=0).max(), np.abs(by_word).sum(axis=1).max()) > 80
    group, within = np.divmod(entries, np.int16(classes))
    error = by_class.T @ states
    logs, slope = _pick(error, group, gradient is not None, large), None
    if gradient is not None:
        own = states @ error.T
        gradient["classes"], gradient["class_bias"] = own[:hidden], own[hidden]
        slope = weights["classes"] @ error
    cuts = np.searchsorted(group, np.arange(classes + 1)).tolist()
    for k, part in ((k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b):
        error = by_word[k].T @ states[:, part]
        logs[part] += _pick(error, within[part], gradient is not None, large)
        if gradient is not None:
            own = states[:, part] @ error.T
            gradient["words"][k], gradient["word_bias"][k] = own[:hidden], own[hidden]
            slope[:, part] += weights["words"][k] @ error
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return logs[back], None if slope is None else slope[:, back]


def _slopes(weights: Weights, before: np.ndarray, kept: list[tuple], slope: np.ndarray, gradient: Weights) -> np.ndarray:
    """Back-propagation through one window; ``slope`` is that of the states.

    Returns the entries read in the window. The gradient of ``inputs`` has rows for these alone.
    """
    hidden = slope.shape[1]
    after = np.zeros(slope.shape[1:], slope.dtype)
    by_input = np.empty((len(before), 3 * hidden, before.shape[1]), slope.dtype)
    by_state = np.empty_like(by_input)
    for t in range(len(before) - 1, -1, -1):
        state, keep, use, new, own = kept[t]
        d = slope[t] + after
        d_new = d * (1 - keep) * (1 - new * new)
        by_input[t, :hidden] = d * (state - new) * keep * (1 - keep)
        by_input[t, hidden:2 * hidden] = d_new * own * use * (1 - use)
        by_input[t, 2 * hidden:] = d_new
        by_state[t, :2 * hidden] = by_input[t, :2 * hidden]
        by_state[t, 2 * hidden:] = d_new * use
        after = (d * keep + weights["state"] @ by_state[t]) * (before[t] != END)
    gradient["state"] = sum(k[0] @ by_state[t].T for t, k in enumerate(kept))
    flat = before.reshape(-1)
    order = np.argsort(flat, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(flat[order]) != 0))
    rows = by_input.transpose(0, 2, 1).reshape(-1, 3 * hidden)[order]
    gradient["inputs"] = np.add.reduceat(rows, first)
    return flat[order[first]]


def _windows(entries: np.ndarray, least: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entries to predict, window by window, each with the entries before them.

    A window has STEPS steps, or more where few columns are left, so that it has about ``least`` entries.
    """
    before = np.vstack((np.full((1, entries.shape[1]), END, np.int16), np.maximum(entries[:-1], END)))
    at = 0
    while at < len(entries):
        width = int((entries[at] >= 0).sum())
        end = at + max(STEPS, least // width)
        yield before[at:end, :width], entries[at:end, :width]
        at = end


def _columns(states: np.ndarray) -> np.ndarray:
    """The states of all steps and streams side by side."""
    return states.transpose(1, 0, 2).reshape(states.shape[1], -1)


def learn(weights: Weights, texts: list[np.ndarray]) -> Weights:
    """The weights after one pass over the texts, by Adam with a falling rate."""
    flat = np.concatenate(texts)
    # Few texts get fewer streams, so that there are some hundred updates. The streams are of one length:
    # a text that goes on in the next one starts anew there.
    count = int(np.clip(len(flat) // (STEPS * 200), 4, STREAMS))
    entries = np.full((count, -(-len(flat) // count)), -1, np.int16)
    entries.reshape(-1)[:len(flat)] = flat
    entries = np.ascontiguousarray(entries.T)
    weights = {k: v.copy() for k, v in weights.items()}
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    hidden = len(weights["state"])
    state = np.zeros((hidden, entries.shape[1]), np.float32)
    updates = -(-len(entries) // STEPS)
    for n, (before, wanted) in enumerate(_windows(entries), 1):
        gradient = {k: np.zeros_like(v) for k, v in weights.items() if k != "inputs"}
        states, kept = run_states(weights, before, state[:, :before.shape[1]])
        state = states[-1]
        there = np.flatnonzero(wanted >= 0)
        slope = np.zeros((hidden, wanted.size), np.float32)
        slope[:, there] = predict(weights, _columns(states)[:, there], wanted.reshape(-1)[there], gradient)[1]
        read = _slopes(weights, before, kept, slope.reshape(hidden, *wanted.shape).transpose(1, 0, 2), gradient)
        rate, scale = RATE * (1 - (n - 1) / updates), float(max(len(there), 1))
        for k, g in gradient.items():
            own = read if k == "inputs" else ...
            g /= scale
            mean = first[k][own] = first[k][own] * 0.9 + g * 0.1
            square = second[k][own] = second[k][own] * 0.99 + g * g * 0.01
            weights[k][own] += rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-6)
    return weights


def log_likelihoods(weights: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each text (entries, with its end)."""
    total = np.zeros(len(texts))
    if not texts:
        return total
    count = min(len(texts), 2 * STREAMS)
    entries, owner = streams(texts, count)
    state = np.zeros((len(weights["state"]), count), np.float32)
    at = 0
    for before, wanted in _windows(entries, STEPS * STREAMS):
        states, _ = run_states(weights, before, state[:, :before.shape[1]])
        state = states[-1]
        there = np.flatnonzero(wanted >= 0)
        logs, _ = predict(weights, _columns(states)[:, there], wanted.reshape(-1)[there])
        total += np.bincount(owner[at:at + len(wanted), :wanted.shape[1]].reshape(-1)[there], logs, len(texts))
        at += len(wanted)
    return total


def _documents(table: pa.Table) -> Iterator[tuple[bool, list[bytes]]]:
    """Whether a document is held out, and its words, A-Z in lower case."""
    for held, text in zip(table.column("held_out").to_pylist(), (x for c in table.column("text").chunks for x in c)):
        yield held, text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def _ask(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The words of a group of documents, with their counts in training, for the words' buckets."""
    def ask(table: pa.Table) -> pa.Table:
        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()
        for held, words in _documents(table):
            others.update(words) if held else counts.update(words)
        parts: dict[int, list[bytes]] = {}
        for word in counts.keys() | others:
            parts.setdefault(zlib.crc32(word) % buckets, []).append(word)
        zstd = zstandard.ZstdCompressor(level=1)
        shard = table.column("shard")[0].as_py()
        return pa.table({
            "bucket": pa.array(list(parts), pa.int32()), "shard": pa.array([shard] * len(parts), pa.int32()),
            "words": pa.array([zstd.compress(b" ".join(x)) for x in parts.values()], pa.binary()),
            "counts": pa.array([np.array([counts[w] for w in x], "<i8").tobytes() for x in parts.values()], pa.binary())})
    return ask


def _asked(table: pa.Table) -> tuple[Counter[bytes], list[list[bytes]]]:
    unzip = zstandard.ZstdDecompressor().decompress
    total: Counter[bytes] = Counter()
    lists = [unzip(x).split(b" ") for x in table.column("words").to_pylist()]
    for words, counts in zip(lists, table.column("counts").to_pylist()):
        for word, n in zip(words, np.frombuffer(counts, "<i8").tolist()):
            total[word] += n
    return total, lists


def _answer(table: pa.Table) -> pa.Table:
    """For each group of documents, its words with their counts in all training documents."""
    total, lists = _asked(table)
    counts = [np.array([total[w] for w in words], "<i8").tobytes() for words in lists]
    return table.set_column(3, "counts", pa.array(counts, pa.binary()))


def _common(table: pa.Table) -> pa.Table:
    """The most frequent words of a bucket, and one row with its numbers of words and distinct words."""
    total, _ = _asked(table)
    top = heapq.nsmallest(CLASSES[1] ** 2, ((-n, w) for w, n in total.items() if n))
    return pa.table({"word": pa.array([w for _, w in top] + [None], pa.binary()),
                     "n": pa.array([-n for n, _ in top] + [sum(total.values())], pa.int64()),
                     "kinds": pa.array([0] * len(top) + [sum(n > 0 for n in total.values())], pa.int64())})


def _entries(words: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    return np.array([*map(vocabulary.get, words, repeat(RARE)), END], np.int16)


def _train(weights: bytes, classes: int, vocabulary: dict[bytes, int]) -> Callable[[pa.Table], pa.Table]:
    def train(table: pa.Table) -> pa.Table:
        texts = [_entries(words, vocabulary) for _, words in _documents(table)]
        learned = packed(learn(unpacked(weights, classes), texts))
        return pa.table({"part": table.column("shard")[:1], "weights": pa.array([learned], pa.binary()),
                         "tokens": pa.array([sum(map(len, texts))], pa.int64())})
    return train


def _average(table: pa.Table) -> pa.Table:
    tokens = table.column("tokens").to_numpy()
    total = sum(np.frombuffer(w, "<f4").astype(np.float64) * n for w, n in zip(table.column("weights").to_pylist(), tokens.tolist()))
    return pa.table({"part": pa.array([table.column("part")[0].as_py()], pa.int32()),
                     "weights": pa.array([(total / tokens.sum()).astype("<f4").tobytes()], pa.binary()),
                     "tokens": pa.array([int(tokens.sum())], pa.int64())})


def averaged(models: DataFrame, parts: int) -> bytes | None:
    """Averages weights by their tokens, FAN at a time. Only the last average reaches the driver."""
    while parts > 1:
        models = models.withColumn("part", F.floor(F.col("part") / FAN).cast("int")).groupBy("part").applyInArrow(
            _average, "part int, weights binary, tokens bigint")
        parts = -(-parts // FAN)
    row = models.first()
    return bytes(row.weights) if row else None


def _score(weights: bytes, classes: int, vocabulary: dict[bytes, int], tokens: int, kinds: int, ends: int, rare: tuple[float, float]):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        unzip = zstandard.ZstdDecompressor().decompress
        counts: dict[bytes, int] = {}
        for words, own in zip(answers.column("words").to_pylist(), answers.column("counts").to_pylist()):
            counts.update(zip(unzip(words).split(b" "), np.frombuffer(own, "<i8").tolist()))
        texts, rows = [], []
        for _, words in _documents(docs):
            seen = np.array([*map(counts.__getitem__, words), ends], np.float64)
            text = _entries(words, vocabulary)
            logs = np.log10(seen + SMOOTH)
            outside = text == RARE
            rows.append((len(seen), int((seen > 0).sum()), logs.sum() - len(seen) * np.log10(tokens + SMOOTH * (kinds + 1)),
                         logs[outside].sum() - outside.sum() * np.log10(rare[0] + SMOOTH * (rare[1] + 1))))
            texts.append(text)
        n, known, base, within = zip(*rows)
        model = log_likelihoods(unpacked(weights, classes), texts) / np.log(10) + np.array(within)
        return pa.table({"id": docs.column("id"), "held_out": docs.column("held_out"), "n_tokens": pa.array(n, pa.int64()),
                         "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([tokens] * len(n), pa.int64()),
                         "base_score": pa.array(base, pa.float64()), "score": pa.array(model, pa.float64())})
    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every document under a model of those that are not held out.

    Words are lower-cased (A-Z) and end at ASCII white space; each text ends with one more token.
    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by smoothed counts alone) and ``score`` (by the model).

    A null text is an empty one. Repeated rows are documents of their own. ``held_out`` null counts
    as false. If everything is held out, the model stays as it starts and all words are equally rare.
    An empty table gives an empty result. The model's size follows the distinct words in training, see
    ``classes_for``.
    """
    size = text_bytes(docs, text_col)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    groups, learners = max(2 * cores, size // GROUP_BYTES + 1), size // (2 * GROUP_BYTES) + 1
    held = F.coalesce(held_out, F.lit(False))
    source = docs.select(F.col(id_col).alias("id"), held.alias("held_out"), F.col(text_col).cast("string").alias("text"))

    def dealt(rows: DataFrame, count: int) -> DataFrame:
        # By text as well, so that rows without an id spread out.
        return rows.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(count)).cast("int"))

    shards = dealt(source, groups).groupBy("shard")
    asked = stored(shards.applyInArrow(_ask(groups), "bucket int, shard int, words binary, counts binary"), "words")
    common = stored(asked.groupBy("bucket").applyInArrow(_common, "word binary, n bigint, kinds bigint"), "frequent-words")
    words, kinds = common.where("word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    ends = source.where(~F.col("held_out")).select("id").count()
    classes = classes_for(kinds)
    top = common.where("word IS NOT NULL").orderBy(F.desc("n"), "word").limit(classes * classes - 2).collect()
    vocabulary = {bytes(row.word): i for i, row in enumerate(top, 2)}
    known = sum(row.n for row in top)
    counts = np.zeros(classes * classes)
    counts[[END, RARE]] = ends + SMOOTH, words - known + SMOOTH
    counts[2:2 + len(top)] = [row.n for row in top]

    weights = packed(fresh_weights(counts))
    for turn in range(2):
        own = dealt(source.where(~F.col("held_out")).where(F.pmod(F.xxhash64("text", "id", F.lit(7)), F.lit(2)) == turn), learners)
        weights = averaged(own.groupBy("shard").applyInArrow(
            _train(weights, classes, vocabulary), "part int, weights binary, tokens bigint"), learners) or weights
    answers = asked.groupBy("bucket").applyInArrow(_answer, "bucket int, shard int, words binary, counts binary")
    return shards.cogroup(answers.groupBy("shard")).applyInArrow(
        _score(weights, classes, vocabulary, words + ends, kinds + (ends > 0), ends, (words - known, kinds - len(top))),
        f"id {dict(source.dtypes)['id']}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double")
