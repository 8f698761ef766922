"""Language of texts and of the spans of mixed-language texts.

A word's letters fix its script, and only languages written in that script stay candidates.
Each candidate scores the word by its letter trigrams, learned from texts of known language.
A Viterbi pass over the words then finds the labelling with the best total, where a change
of language costs ``SWITCH_PENALTY``; its runs are the spans, and the language with the most
letters is the text's.

Defined results: a null text, a text without letters, and any text when nothing was learned
are ``und`` with score 0 and no spans; texts and labels that are null teach nothing; equal
scores go to the language that sorts first; other columns pass through.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbase.llm.batches import slices, with_columns

UNKNOWN = "und"
# Cost of a language change, in natural-log units: a few clear words outweigh it.
SWITCH_PENALTY = 12.0
TRIGRAM_BITS = 16
# A script counts as a language's own from this share of its training letters.
SCRIPT_SHARE = 0.01
# Words a worker remembers the scores of before it starts afresh; bounds its memory only.
MEMO_WORDS = 250_000
# First character of each range of letters, and the script that goes on from there.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other indic"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other indic"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "latin"), (0xFB50, "arabic"), (0xFE00, "other"), (0x20000, "han"),
]
SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
# Vowel signs and other marks belong to the letter before them.
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def trigram_places(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, table place) of every letter trigram, with a blank at either end."""
    text = " " + " ".join(words) + " "
    data = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    code = (data[:-2] * np.uint64(1_000_003) + data[1:-1]) * np.uint64(1_000_003) + data[2:]
    place = code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TRIGRAM_BITS)
    middle = np.flatnonzero(data[1:-1] != 32)
    return np.cumsum(data == 32)[middle + 1] - 1, place[middle].astype(np.int64)


def scripts_of(words: list[str]) -> np.ndarray:
    """The script number of each word, by its first letter."""
    first = np.array([ord(w[0]) for w in words], np.int64)
    return SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, first, "right") - 1]


@dataclass
class LanguageModel:
    """Languages in order, trigram log-probabilities and the scripts each is written in."""

    languages: list[str]
    trigrams: np.ndarray
    written: np.ndarray
    memo: dict[str, int] = field(default_factory=dict)
    known: list[np.ndarray] = field(default_factory=list)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word: each candidate's log-probability, far below for other scripts."""
        number, place = trigram_places(words)
        out = np.stack([np.bincount(number, t[place], len(words)) for t in self.trigrams], 1)
        own = self.written[:, scripts_of(words)].T
        own |= ~own.any(1, keepdims=True)  # a script that no language has favours none
        return np.where(own, out - out.max(1, keepdims=True), -1e4).astype(np.float32)

    def look_up(self, words: list[list[str]]) -> np.ndarray:
        """Scores of all words of all texts, one after the other."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
            self.known.clear()
        missing = [*set().union(*words).difference(self.memo)]
        if missing:
            self.memo.update(zip(missing, range(len(self.memo), len(self.memo) + len(missing))))
            self.known.append(self.word_scores(missing))
        if len(self.known) > 1:
            self.known[:] = [np.concatenate(self.known)]
        at = [np.fromiter(map(self.memo.__getitem__, w), np.int64, len(w)) for w in words]
        return self.known[0][np.concatenate(at)]

    def label(self, words: list[list[str]]) -> np.ndarray:
        """The best labelling of every text's words, all texts taking a step together."""
        scores = self.look_up(words)
        length = np.array([*map(len, words)])
        start = np.cumsum(length) - length
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        active = len(length) - np.searchsorted(length[::-1], np.arange(length[0] + 1), "right")
        came = np.zeros(scores.shape, np.int16)  # the language before, for each language now
        total = scores[start]
        stay = np.arange(len(self.languages), dtype=np.int16)
        for step in range(1, length[0]):
            n = active[step]
            before = total[:n]
            best = before.argmax(1)
            switched = before[np.arange(n), best] - SWITCH_PENALTY
            change = before < switched[:, None]
            at = start[:n] + step
            came[at] = np.where(change, best[:, None], stay)
            total[:n] = np.maximum(before, switched[:, None]) + scores[at]
        out = np.empty(len(scores), np.int16)
        now = total.argmax(1)
        for step in range(length[0] - 1, -1, -1):
            n = active[step]
            at = start[:n] + step
            out[at] = now[:n]
            now[:n] = came[at, now[:n]]
        return out

    def identify(self, texts: list[str | None]) -> tuple[list, list, list, list]:
        """For each text: language, score, and the languages and last words of its spans."""
        words = [WORDS.findall(t.lower()) if t else [] for t in texts]
        n = len(texts)
        named, scores, spans, ends = [UNKNOWN] * n, [0.0] * n, [[] for _ in texts], [[] for _ in texts]
        full = [i for i in range(n) if words[i]]
        if not full or not self.languages:
            return named, scores, spans, ends
        label = self.label([words[i] for i in full])
        letters = np.fromiter((len(w) for i in full for w in words[i]), np.int64, len(label))
        owner = np.repeat(np.arange(len(full)), [len(words[i]) for i in full])
        kinds = len(self.languages)
        share = np.bincount(owner * kinds + label, letters, len(full) * kinds).reshape(-1, kinds)
        best = share.argmax(1)
        certain = share.max(1) / share.sum(1)
        last = np.flatnonzero(np.append((np.diff(owner) != 0) | (np.diff(label) != 0), True))
        first = np.searchsorted(owner, np.arange(len(full)))
        for k, i in enumerate(full):
            named[i], scores[i] = self.languages[best[k]], float(certain[k])
        for j, k, kind in zip(last.tolist(), owner[last].tolist(), label[last].tolist()):
            spans[full[k]].append(self.languages[kind])
            ends[full[k]].append(int(j - first[k]) + 1)
        return named, scores, spans, ends


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every text whose language is given.

    What reaches the driver is one count per language and table place, whatever the data.
    """
    scripts_at = 1 << TRIGRAM_BITS

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        table: dict[str, np.ndarray] = {}

        def settle() -> None:
            for lang, seen in words.items():
                if not seen:
                    continue
                own = table.setdefault(lang, np.zeros(scripts_at + len(SCRIPT_NAMES)))
                names, times = [*seen], np.fromiter(seen.values(), float, len(seen))
                number, place = trigram_places(names)
                own += np.bincount(place, times[number], len(own))
                own += np.bincount(scripts_at + scripts_of(names), times, len(own))
                seen.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words.setdefault(lang, Counter()).update(
                        WORDS.findall(text.lower()))
                if sum(map(len, words.values())) > MEMO_WORDS:
                    settle()
        settle()
        for lang, own in table.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])],
                names=["lang", "place", "n"])

    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = known.mapInArrow(counts, "lang string, place long, n double").groupBy(
        "lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), scripts_at + len(SCRIPT_NAMES)))
    table[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int),
          rows["place"].to_numpy(int)] = rows["n"].to_numpy()
    trigrams, scripts = table[:, :scripts_at] + 0.5, table[:, scripts_at:]
    return LanguageModel(
        languages, np.log(trigrams / trigrams.sum(1, keepdims=True)),
        scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (share of letters in that language) and the spans.

    ``span_langs`` and ``span_ends`` hold the language of each span and the number of words
    up to its end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.trigrams, model.written))
    models: list[LanguageModel] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not models:
            models.append(LanguageModel(*shared.value))
        named, scores, spans, ends = models[0].identify(texts.to_pylist())
        return [pa.array(named, pa.string()), pa.array(scores, pa.float64()),
                pa.array(spans, pa.list_(pa.string())), pa.array(ends, pa.list_(pa.int32()))]

    return with_columns(docs, text_col, [
        T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
        T.StructField("span_langs", T.ArrayType(T.StringType())),
        T.StructField("span_ends", T.ArrayType(T.IntegerType()))], compute)
