"""Encoding whole texts with a public tokenizer file inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer, pre_tokenizers

from reportlens.llm.texts import WordHasher

TOKENIZER_FILE = "word_bpe_49k.json"
# A worker forgets the words it has learnt when there are more.
MOST_WORDS = 3_000_000
# Letters whose case folding and composition are plain, then punctuation without the apostrophe.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Ids of whole texts, for tokenizers that never join characters across white space.

    Such a tokenizer gives a text the ids of its words in a row. Each distinct
    word is encoded once per worker and then looked up by its hash.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer, spec = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        self.letters = None
        if "Lowercase" in json.dumps(spec["normalizer"]) and (suffix := spec["model"].get("end_of_word_suffix")):
            # For lower-case letters alone: the same merges without the costly normalisation and pattern.
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.hasher = WordHasher()
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, sorted; their ids are flat[at : at + size]
        self.at, self.size, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _each(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, from the tokenizer itself."""
        if self.letters is None:
            return self._each(words)
        parts = [PLAIN.fullmatch(w) for w in words]
        stems = list({m[1].lower() for m in parts if m})
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(self.letters.encode(" ".join(stems[i : i + 1000]), add_special_tokens=False).ids, np.uint32)
                                                       for i in range(0, len(stems), 1000))])
        found = dict(zip(stems, np.split(ids, np.flatnonzero(self.last[ids]) + 1), strict=False))
        others = list({m[2] if m else w for m, w in zip(parts, words, strict=True)} - {""})
        rest = dict(zip(others, self._each(others), strict=True))
        return [(np.concatenate([found[m[1].lower()], rest[m[2]]]) if m[2] else found[m[1].lower()]) if m else rest[w]
                for m, w in zip(parts, words, strict=True)]

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self.encode_words(words)
        sizes = np.array([len(x) for x in ids], np.int64)
        at = len(self.flat) + np.cumsum(sizes) - sizes
        order = np.argsort(known := np.append(self.known, hashes), kind="stable")
        self.known, self.at, self.size = known[order], np.append(self.at, at)[order], np.append(self.size, sizes)[order]
        self.flat = np.concatenate([self.flat, *ids])

    def __call__(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> list[np.ndarray]:
        """Per text in ``data`` (UTF-8, with n + 1 byte offsets) its ids and then ``end_id``."""
        hashes, first = self.hasher(data, bounds, False)
        code, distinct = pd.factorize(hashes)
        if len(self.known) + len(distinct) > MOST_WORDS:
            self.forget()
        near = np.searchsorted(self.known, distinct)
        new = np.flatnonzero((near == len(self.known)) | (np.append(self.known, np.uint64(0))[near] != distinct))
        if len(new):
            some = np.full(len(distinct), -1)
            some[code[::-1]] = np.arange(len(code))[::-1]  # where each distinct word is first
            raw, (starts, ends) = data.tobytes(), self.hasher.spans
            self.learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[some[new]].tolist(), ends[some[new]].tolist(), strict=True)])
        where = np.searchsorted(self.known, distinct)[code]
        sizes, at = self.size[where], self.at[where]
        total = np.append(0, np.cumsum(sizes))
        ids = self.flat[np.repeat(at - total[:-1], sizes) + np.arange(total[-1])]
        cuts = total[first]
        out = np.full(len(ids) + len(bounds) - 1, end_id, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(bounds) - 1), np.diff(cuts))] = ids
        return np.split(out, (cuts + np.arange(len(cuts)))[1:-1])


@lru_cache(1)
def encoder(tokenizer: str) -> Encoder:
    """The worker's encoder, kept from task to task with the words it has learnt."""
    return Encoder(tokenizer)
