"""BPE encoding and decoding with forced boundaries.

A merge can only join two neighbouring symbols that stand side by side inside some token
of the vocabulary. Where a word holds a pair of bytes that no token contains, a token
boundary is therefore certain: the word is cut there, every fragment is encoded on its
own and the ids are concatenated. All fragments of the words that a batch brings anew are
merged together in numpy, and each Python worker keeps a bounded memo of encoded words.

Two kinds of tokenizer files of the ``tokenizers`` library are read: byte-level BPE whose
tokens keep the leading space, and word BPE that lower-cases, drops white space and marks
word ends. The ids equal those of the library's ``encode(text, add_special_tokens=False)``.

Defined results: a null text encodes as an empty one, to no ids; null ids decode to the
empty text; other columns pass through unchanged and the added column replaces one of the
same name.
"""

from __future__ import annotations

import json
import os
import re
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelbase.llm.batches import with_columns

# The split that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Entries a worker keeps in each memo before only the words in use stay; bounds its memory only.
MEMO_ENTRIES = 250_000
# Above every merge rank.
NO_MERGE = np.int32((1 << 31) - 1)
# Below this character every text is in NFC, and letter classes agree in all libraries.
SIMPLE_LIMIT = "\u0300"
# Python's str.split() also cuts at these four controls, which are no white space in Unicode.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Kinds of the characters below that limit: runs of letters, of numbers and of others are pieces.
# The kind 0 needs the pattern itself: white space and the apostrophe of contractions.
KIND = np.array([0 if c == "'" or regex.match(r"[\s\x1c-\x1f]", c) else 1 if regex.match(r"\p{L}", c)
                 else 2 if regex.match(r"\p{N}", c) else 3 for c in map(chr, range(ord(SIMPLE_LIMIT)))])
SPACE_BEFORE_SPACE = re.compile(r" (?=\s|\Z)")
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in set(shown))
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


class ForcedBoundaryBpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.end = model.get("end_of_word_suffix") or ""
        self.words_only = spec["normalizer"] is not None
        if self.words_only:
            splits = spec["pre_tokenizer"]["pretokenizers"]
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        else:
            self.pattern = regex.compile(BYTE_LEVEL_PATTERN)
        chars = byte_characters()
        byte_of = {c: b for b, c in enumerate(chars)}
        # A tokenizer without word ends has the same symbol for a byte wherever it stands.
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.last = np.array([vocab[c + self.end] for c in chars], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.merge_rank = np.argsort(keys).astype(np.int32)
        self.merge_keys = keys[self.merge_rank]
        self.merged_id = np.array([vocab[a + b] for a, b in pairs], np.int32)
        # Pairs inside some token: plain at a * 256 + b, with b ending the word 65,536 later.
        self.joined = np.zeros(2 * 65536, bool)
        for token in vocab:
            ends = bool(self.end) and token.endswith(self.end)
            body = [byte_of.get(c, 0) for c in (token[:-len(self.end)] if ends else token)]
            for i, (a, b) in enumerate(zip(body, body[1:])):
                self.joined[65536 * (ends and i == len(body) - 2) + a * 256 + b] = True
        # Merge ranks of pairs of bytes, at the same places.
        left, right = np.repeat(self.inner, 256), (np.tile(ends, 256) for ends in (self.inner, self.last))
        self.byte_ranks = np.concatenate([self.ranks(left, own) for own in right])
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        self.names = {i: t for t, i in (vocab | self.specials).items()}
        self.byte_of, self.has_decoder = byte_of, spec["decoder"] is not None
        self.token_bytes = {
            i: t.encode() if i in self.specials.values() or not self.has_decoder
            else bytes(byte_of[c] for c in t) for i, t in self.names.items()
        }
        self.words: dict[str, bytes] = {}
        self.spaced_words: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, ``NO_MERGE`` for pairs that never merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_rank[at], NO_MERGE)

    def encode_pieces(self, text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, index of each id's first byte) of pieces that follow one another in ``text``.

        All fragments take a step together: each merges its lowest-ranked pair, leftmost
        first, and leaves once nothing in it merges.
        """
        data = np.frombuffer(text, np.uint8).astype(np.int32)
        final = np.zeros(len(data), bool)
        final[np.cumsum(lengths) - 1] = True
        symbol = np.where(final, self.last[data], self.inner[data])
        pair = data[:-1] * 256 + data[1:]
        if self.end:
            pair += 65536 * final[1:].astype(np.int32)
        forced = ~self.joined[pair]
        starts = np.concatenate([[True], final[:-1] | forced])
        result = np.full(len(data), -1, np.int32)
        at = np.arange(len(data), dtype=np.int32)
        rank = np.append(self.byte_ranks[pair], NO_MERGE)
        rank[np.append(starts[1:], True)] = NO_MERGE
        while len(at):
            first = np.flatnonzero(starts)
            size = np.diff(np.append(first, len(at)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            merge = (rank == lowest) & (rank < NO_MERGE)
            overlap = merge[1:] & merge[:-1]
            if overlap.any():  # a a a: every second pair of such a run merges
                index = np.arange(len(at))
                run_start = np.maximum.accumulate(
                    np.where(merge & ~np.append(False, overlap), index, 0))
                merge &= (index - run_start) % 2 == 0
            where = np.flatnonzero(merge)
            symbol[where] = self.merged_id[rank[where]]
            done = lowest == NO_MERGE
            result[at[done]] = symbol[done]
            keep = ~done
            keep[where + 1] = False
            rank[where] = rank[where + 1]
            changed = np.zeros(len(at), bool)
            changed[where] = True
            at, symbol, rank, starts, changed = (
                x[keep] for x in (at, symbol, rank, starts, changed))
            if not len(at):
                break
            # Only pairs beside a merge have a new rank; pairs across fragments never merge.
            near = (changed | np.append(changed[1:], False)) & ~np.append(starts[1:], True)
            near = np.flatnonzero(near)
            rank[changed] = NO_MERGE
            rank[near] = self.ranks(symbol[near], symbol[near + 1])
        where = np.flatnonzero(result >= 0)
        return result[where], where

    def pieces(self, word: str) -> list[bytes]:
        """The byte strings inside which merges happen."""
        if word.isascii() or max(word) < SIMPLE_LIMIT:
            return [p.encode() for p in
                    self.pattern.findall(word.lower() if self.words_only else word)]
        if self.words_only:
            word = self.library.normalizer.normalize_str(word)
        split = self.library.pre_tokenizer.pre_tokenize_str(word)
        return [bytes(map(self.byte_of.__getitem__, piece)) for piece, _ in split]

    def simple_pieces(self, words: list[str], prefix: str
                      ) -> tuple[list[str], list[str], np.ndarray, np.ndarray]:
        """(words split here, the other words, byte lengths of the former, and of their pieces).

        Words of simple characters are split all at once, where the kind of character changes.
        """
        if self.words_only or not words:
            return [], words, *np.zeros((2, 0), np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        kind = np.where(points < len(KIND), KIND[np.minimum(points, len(KIND) - 1)], 0)
        ends = np.cumsum(sizes)
        odd = np.append(0, np.cumsum(kind == 0))
        simple = (odd[ends] == odd[ends - sizes]) & (sizes > 0)
        inside = np.repeat(simple, sizes)
        if not len(inside) or not inside.any():
            return [], words, *np.zeros((2, 0), np.int64)
        kind, width = kind[inside], 1 + (points[inside] >= 0x80)
        first = np.cumsum(sizes[simple]) - sizes[simple]
        width[first] += len(prefix)
        new = np.append(True, kind[1:] != kind[:-1])
        new[first] = True
        return ([*compress(words, simple)], [*compress(words, ~simple)],
                np.add.reduceat(width, first), np.add.reduceat(width, np.flatnonzero(new)))

    def learn_words(self, memo: dict[str, bytes], words: set[str], prefix: str = "") -> None:
        """Encode the words that ``memo`` lacks, all at once."""
        if len(memo) > MEMO_ENTRIES:
            lasting = {word: memo[word] for word in memo.keys() & words}
            memo.clear()
            memo.update(lasting)
        simple, others, sizes, lengths = self.simple_pieces([*words.difference(memo)], prefix)
        pieces = [self.pieces(prefix + word) for word in others]
        flat = [piece for own in pieces for piece in own]
        missing = simple + others
        text = (prefix + prefix.join(simple)).encode() if simple else b""
        if not text and not flat:
            memo.update(dict.fromkeys(missing, b""))
            return
        ids, starts = self.encode_pieces(
            text + b"".join(flat), np.append(lengths, np.array([*map(len, flat)], np.int64)))
        sizes = np.append(sizes, np.array([sum(map(len, own)) for own in pieces], np.int64))
        bounds = (4 * np.searchsorted(starts, np.cumsum(sizes))).tolist()
        packed = ids.astype("<u4").tobytes()
        memo.update(zip(missing, map(packed.__getitem__, map(slice, [0, *bounds], bounds))))

    def split_words(self, text: str) -> list[str]:
        """Words of a text; byte-level words but the first stand for a space and the word."""
        if self.words_only:
            return WHITE_SPACE.split(text) if SEPARATOR_CONTROLS.search(text) else text.split()
        return (SPACE_BEFORE_WORD.split(text) if SPACE_BEFORE_SPACE.search(text)
                else text.split(" "))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [
            self.special_split.split(t) if t and any(s in t for s in self.specials) else [t or ""]
            for t in texts
        ]
        # Odd places hold special tokens, even places the text between them.
        words = [[p if i % 2 else self.split_words(p) for i, p in enumerate(own)] for own in parts]
        plain = [w for own in words for w in own[::2]]
        if self.words_only:
            self.learn_words(self.words, set().union(*plain))
            found = self.words.__getitem__
            encoded = lambda own: b"".join(map(found, own))
        else:
            self.learn_words(self.words, {w[0] for w in plain})
            rest = [w[1:] for w in plain]
            self.learn_words(self.spaced_words, set().union(*rest), " ")
            spaced = self.spaced_words.__getitem__
            encoded = lambda own: self.words[own[0]] + b"".join(map(spaced, own[1:]))
        return [
            b"".join(np.uint32(self.specials[w]).tobytes() if i % 2 else encoded(w)
                     for i, w in enumerate(own))
            for own in words
        ]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; word BPE without a decoder gives its tokens joined by spaces."""
        parts = map(self.token_bytes.__getitem__, ids)
        return (b"" if self.has_decoder else b" ").join(parts).decode("utf-8", "replace")


_LOADED: dict[int, ForcedBoundaryBpe] = {}


def loaded(tokenizer_json: str) -> ForcedBoundaryBpe:
    """The worker's encoder for a tokenizer file, kept with its memos between tasks."""
    key = hash(tokenizer_json)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ForcedBoundaryBpe(tokenizer_json)
    return _LOADED[key]


def tokenizer_text(df: DataFrame, tokenizer_file: str | None, default: str) -> Broadcast:
    """The tokenizer file (a few megabytes whatever the data), read once and broadcast."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], default)
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, text_col: str = "text", ids_col: str = "ids",
           tokenizer_file: str | None = None) -> DataFrame:
    """Add the token ids of a text column, packed as little-endian unsigned 32-bit integers.

    ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    source = tokenizer_text(df, tokenizer_file, "word_bpe_49k.json")
    return with_columns(
        df, text_col, [T.StructField(ids_col, T.BinaryType())],
        lambda texts: [pa.array(loaded(source.value).encode_batch(texts.to_pylist()), pa.binary())])


def decode(df: DataFrame, ids_col: str = "ids", text_col: str = "decoded",
           tokenizer_file: str | None = None) -> DataFrame:
    """Add the text that a column of packed token ids stands for."""
    source = tokenizer_text(df, tokenizer_file, "word_bpe_49k.json")

    def compute(column: pa.Array) -> list[pa.Array]:
        decoder = loaded(source.value)
        return [pa.array([decoder.decode(np.frombuffer(ids or b"", "<u4").tolist())
                          for ids in column.to_pylist()], pa.string())]

    return with_columns(df, ids_col, [T.StructField(text_col, T.StringType())], compute)
