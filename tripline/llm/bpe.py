"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

BPE has one encoding for each prefix of a word, so it is enough to know that
encoding's last token. An automaton over the vocabulary lists the tokens that
end at each position; of these the right one is the token that may stand next
to the last token of the prefix before it. Following the last tokens back from
the end of the word gives the ids.

Two tokens may stand side by side if BPE, run on their joined text, would leave
the border between them. Only symbols along the border matter: those that end
the left token at some stage of its merging and those that begin the right one.
The border falls if two of them form a merge that comes before either is used up
by its own token.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.packing import byte_symbols

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
END = "\n"  # stands for the end of a word; no byte symbol is a newline
NEVER = 1 << 60
CACHED_WORDS = 300_000


class Borders(dict):
    """Whether BPE leaves two tokens apart, by (left, right). Equal merges are done from left to right."""

    def __init__(self, bpe: "WordBpe"):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= 10 * CACHED_WORDS:
            self.clear()
        merges, (left, right) = self.bpe.merges, pair
        falls = any(
            (found := merges.get((a, b))) and found[0] < a_used and found[0] <= b_used
            for a, a_used in self.bpe.border(left, 1)
            for b, b_used in self.bpe.border(right, 0)
        )
        self[pair] = not falls
        return not falls


class WordBpe:
    """A word-level BPE tokenizer read from the text of a `tokenizer.json`.

    The file names the split pattern, the word-end suffix, the merges and the
    special tokens; texts are NFC-normalised and lower-cased, white space only
    separates words."""

    def __init__(self, told: str):
        self.told = told

    def __getstate__(self) -> dict:
        return {"told": self.told}

    @cached_property
    def model(self) -> dict:
        return json.loads(self.told)

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self.model["added_tokens"]}

    @cached_property
    def text_of(self) -> dict[int, str]:
        return {i: t for t, i in self.model["model"]["vocab"].items()} | {i: t for t, i in self.special.items()}

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Of each pair of ids that merges, its rank and the id that it becomes."""
        vocab = self.model["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self.model["model"]["merges"])
        return {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def parts(self) -> dict[int, tuple[int, int, int]]:
        """Of each merged id, its merge's rank and the two ids."""
        return {whole: (rank, *pair) for pair, (rank, whole) in reversed(self.merges.items())}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        suffix = self.model["model"]["end_of_word_suffix"]
        found = ahocorasick.Automaton()
        for token, i in self.model["model"]["vocab"].items():
            plain = token.removesuffix(suffix) + END if token.endswith(suffix) and token != suffix else token
            found.add_word(plain, (i, len(plain)))
        found.make_automaton()
        return found

    @cached_property
    def pieces(self) -> regex.Pattern:
        split = next(p for p in self.model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        return regex.compile(split["pattern"]["Regex"].replace(r"\s", WHITE))

    @cached_property
    def words(self) -> regex.Pattern:
        return regex.compile(f"[^{WHITE}]+")

    @cached_property
    def symbols(self) -> list[str]:
        return [s for s, _ in sorted(byte_symbols().items(), key=lambda x: x[1])]

    def border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The ids that stand at one end (0 first, 1 last) of a token while it is merged, with the rank that uses each up."""
        out, used = [(token, NEVER)], 0
        while token in self.parts:
            used, *pair = self.parts[token]
            token = pair[side]
            out.append((token, used))
        return out

    @cached_property
    def follows(self) -> "Borders":
        return Borders(self)

    def piece_ids(self, piece: str) -> list[int]:
        """The ids of one piece of the split pattern."""
        plain = piece.isascii() and piece.isprintable()
        text = (piece if plain else "".join(map(self.symbols.__getitem__, piece.encode("utf-8", "replace")))) + END
        follows = self.follows
        last = [-1] * (len(text) + 1)
        begun = [0] * (len(text) + 1)
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                start = end - length
                if start == 0 or last[start] >= 0 and follows[last[start], token]:
                    last[end], begun[end] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = begun[at]
        return ids[::-1]

    @cached_property
    def known_pieces(self) -> dict[str, tuple[int, ...]]:
        return {}

    def ids_of(self, piece: str) -> tuple[int, ...]:
        ids = self.known_pieces.get(piece)
        if ids is None:
            if len(self.known_pieces) >= CACHED_WORDS:
                self.known_pieces.clear()
            ids = self.known_pieces[piece] = tuple(self.piece_ids(piece))
        return ids

    @cached_property
    def known(self) -> dict[str, tuple[bytes, str]]:
        return {}

    def word(self, word: str) -> tuple[bytes, str]:
        """Ids (little-endian 32-bit) and token texts, joined by spaces, of a run of characters without white space."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            pieces = (word,) if word.isascii() and word.isalpha() else self.pieces.findall(word)
            ids = [i for piece in pieces for i in self.ids_of(piece)]
            found = self.known[word] = struct.pack(f"<{len(ids)}I", *ids), " ".join(map(self.text_of.__getitem__, ids))
        return found

    @cached_property
    def special_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a text as little-endian 32-bit integers, and the text that they decode to."""
        found = []
        for n, part in enumerate(self.special_pattern.split(text)):
            if n % 2:
                found.append((np.array([self.special[part]], "<u4").tobytes(), part))
            else:
                # Each character is lower-cased by itself: a final sigma is like any other.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += map(self.word, self.words.findall(plain.lower()))
        return b"".join(x[0] for x in found), " ".join(x[1] for x in found)

    def decode(self, ids: bytes) -> str:
        """The token texts of ids, joined by spaces, as the file names no decoder."""
        return " ".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_tokenizer(path: str) -> WordBpe:
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encode_documents(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """`doc_id`, `ids` (array) and `decoded` of every text; an empty text has no ids."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [tokenizer.encode(t or "") for t in frame["text"]]
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"], "ids": [np.frombuffer(i, "<u4").astype(np.int32) for i, _ in found], "decoded": [d for _, d in found]}
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, "doc_id bigint, ids array<int>, decoded string")


def encoded_digests(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """For every text the number of ids and SHA-256 digests of the ids and of the decoded text."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids, decoded = tokenizer.encode(text or "")
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
