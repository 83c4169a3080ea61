"""Streaming byte-pair encoding and decoding from a tokenizer's own merge list."""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from exomelake.llm.common import map_columns, tokenizer_spec
from exomelake.sources.tables import read_table

DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
CONTROLS = re.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"\p{White_Space}+")
#: How many encoded words a task remembers; beyond it, it starts anew.
REMEMBERED = 1 << 19
#: Texts whose new words are encoded together.
AT_ONCE = 200
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Transducer:
    """Encodes one word at a time with memory that doesn't grow with the word.

    ``lookahead`` is how many symbols past a token's end can still change it.
    Merges apply in the order of the list, so what lies to the right acts
    only through chains of ever earlier merges; one pass over the list adds up
    the longest chain for each symbol. Of a long word, the encoder holds one
    block and this lookahead, and emits the tokens that end before the
    lookahead begins, which no later symbol can change.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in reversed(list(enumerate(pairs)))}
        width = lambda symbol: len(symbol.removesuffix(self.suffix)) if self.suffix else len(symbol)
        reach: dict[str, int] = {}
        for a, b in pairs:
            from_a, from_b = reach.get(a, 0), reach.get(b, 0)
            reach[a] = max(from_a, width(b) + from_b)
            reach[b] = max(from_b, from_a - width(b))
            reach[a + b] = max(reach.get(a + b, 0), from_a - width(b), from_b)
        self.lookahead = max([1, *reach.values()])
        self.block = self.lookahead + 2 * max(map(width, self.ids))

    def _merge(self, symbols: list[str]) -> list[str]:
        rank = self.rank.get
        ranks = [rank(pair, NEVER) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), NEVER)
        return symbols

    def tokens(self, word: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, given as a stream of byte letters."""
        held: list[str] = []
        for letter in word:
            held.append(letter)
            if len(held) > self.lookahead + self.block:
                stable, end = len(held) - 1 - self.lookahead, 0
                for token in self._merge(held[:-1]):
                    if end + len(token) > stable:
                        break
                    yield token
                    end += len(token)
                del held[:end]
        if held:
            held[-1] += self.suffix
            yield from self._merge(held)


class Decoder:
    """Turns tokens into text one by one.

    With a byte-level decoder, it holds the bytes of an unfinished character
    only. A tokenizer without a decoder separates tokens by spaces.
    """

    def __init__(self, spec: str):
        self.bytewise = (json.loads(spec).get("decoder") or {}).get("type") == "ByteLevel"
        self.byte = {c: b for b, c in enumerate(byte_letters())}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, token: str) -> str:
        if self.bytewise:
            return self.state.decode(bytes(self.byte[c] for c in token))
        lead, self.begun = " " if self.begun else "", True
        return lead + token

    def close(self) -> str:
        return self.state.decode(b"", True)


class WordEncoder(dict):
    """Text between white space -> (ids, tokens), both joined by spaces, for a lower-casing word tokenizer."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.transducer = t = Transducer(spec)
        self.special = {t["content"]: str(t["id"]) for t in parsed["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.names = [""] * (max(t.ids.values()) + 1)
        for token, i in t.ids.items():
            self.names[i] = token
        self.numbers = list(map(str, range(len(self.names))))
        self.first = np.array([t.ids[c] for c in self.letters])
        self.last = np.array([t.ids[c + t.suffix] for c in self.letters])
        keys = np.array([t.ids[a] * len(self.names) + t.ids[b] for a, b in t.rank])
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NEVER)
        self.ranks = np.append(np.array(list(t.rank.values()))[order], NEVER)
        self.merged = np.zeros(max(t.rank.values(), default=0) + 1, np.int64)
        for (a, b), i in t.rank.items():
            self.merged[i] = t.ids[a + b]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * len(self.names) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def _merge_all(self, words: list[bytes]) -> list[list[int]]:
        """The ids of many short words, each taking its own next merge in every round."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbol, word = self.first[letters], np.repeat(np.arange(len(words)), sizes)
        symbol[np.cumsum(sizes) - 1] = self.last[letters[np.cumsum(sizes) - 1]]
        rank = np.full(len(symbol), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._rank(symbol[inside], symbol[inside + 1])
        done = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            least = np.minimum.reduceat(rank, starts)
            ended = np.repeat(least == NEVER, sizes)
            done.append((word[ended], symbol[ended]))
            at = np.flatnonzero((rank == np.repeat(least, sizes)) & ~ended)
            at = at[np.diff(word[at], prepend=-1) != 0]
            symbol[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]
            kept = ~ended
            kept[at + 1] = False
            moved = (np.cumsum(kept) - 1)[at]
            word, symbol, rank = word[kept], symbol[kept], rank[kept]
            near = np.concatenate([moved, moved[moved > 0] - 1])
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near] = self._rank(symbol[near], symbol[near + 1])
        word, symbol = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        order = np.argsort(word, kind="stable")
        ids, ends = symbol[order].tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def learn(self, chunks: set[str]) -> None:
        """Encodes those pieces that aren't known yet: short words together, long ones as streams."""
        if len(self) + len(chunks) > REMEMBERED:
            self.clear()
        new = [c for c in chunks if c not in self]
        # Each character on its own: a sigma that ends a word stays a common sigma.
        lowered = ["".join(map(str.lower, c)) if "Σ" in c else c.lower() for c in new]
        parts = [[c] if c.isalpha() else self.split.findall(c) for c in lowered]
        words = [w.encode() for p in parts for w in p]
        short = [w for w in words if len(w) <= 64]
        quick = iter(self._merge_all(short) if short else [])
        of = self.transducer.ids
        ids = iter([next(quick) if len(w) <= 64 else [of[t] for t in self.transducer.tokens(self.letters[b] for b in w)] for w in words])
        number, name = self.numbers.__getitem__, self.names.__getitem__
        for chunk, part in zip(new, parts, strict=True):
            own = [i for _ in part for i in next(ids)]
            self[chunk] = " ".join(map(number, own)), " ".join(map(name, own))

    def encode(self, texts: list[str]) -> list[list[tuple[str, str]]]:
        """What the words of each text give, in order."""
        rows = []
        for text in texts:
            row: list[str] = []
            for part in self.specials.split(text) if "<|" in text else [text]:
                if part not in self.special:
                    part = unicodedata.normalize("NFC", part)
                    # str.split() also splits at four control characters that aren't white space here.
                    row += part.split() if not CONTROLS.search(part) else filter(None, SPACE.split(part))
                else:
                    row.append(part)
            rows.append(row)
        self.learn({c for row in rows for c in row}.difference(self.special))
        self.update({t: (i, t) for t, i in self.special.items()})
        return [list(map(self.__getitem__, row)) for row in rows]


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def _digest(doc_id: pa.Array, text: pa.Array, spec) -> dict:
    encoder = word_encoder(spec.value)
    counts, ids, decoded = [], [], []
    for lo in range(0, len(text), AT_ONCE):
        for words in encoder.encode([body or "" for body in text[lo : lo + AT_ONCE].to_pylist()]):
            joined = " ".join([w[0] for w in words])
            counts.append(joined.count(" ") + bool(joined))
            ids.append(sha256(joined.encode()).hexdigest())
            decoded.append(sha256(" ".join([w[1] for w in words]).encode()).hexdigest())
    return {"doc_id": doc_id, "n_tokens": counts, "ids_sha256": ids, "decoded_sha256": decoded}


def token_digests(docs: DataFrame, spec) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them, for each row.

    A null text counts as empty; an empty one has no token and the digests of
    an empty string.
    """
    return map_columns(docs, ["doc_id", "text"], partial(_digest, spec=spec), DIGESTS)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes every whole text of ``documents``."""
    spec = tokenizer_spec(spark, "word_bpe_49k.json", tokenizers)
    return token_digests(read_table(spark, folder, "documents"), spec)
