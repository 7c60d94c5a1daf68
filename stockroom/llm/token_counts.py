"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

In a byte-pair encoding, the ids of a prefix are those of a shorter prefix plus one
last token, and a token may follow another exactly when the pair encodes to itself.
So the table of a word is filled from left to right: each prefix takes the one last
token that fits the prefix before it, and counts one more.  The finished table answers
how many tokens any cut of the text has, and where to cut it for a token budget,
without encoding anything again.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.encoding import LETTERS, byte_name, distinct_words
from stockroom.llm.words import ragged, text_slices

# Printable ASCII but the apostrophe (which starts contractions), and accented Latin letters.
REGULAR = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(f"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
# Contractions are one piece only when complete: cut after its first letter, each of these is an apostrophe and a letter.
LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}


def joins_previous(character: str) -> bool:
    """Whether normalization may merge the character into the one before it: marks, and Korean vowels and finals."""
    return character > "\u02ff" and (category(character)[0] == "M" or "\u1160" <= character <= "\u11ff")


class PrefixCounter:
    """Token counts of the prefixes of words, for a byte-level BPE file with a word-end suffix that drops white space."""

    def __init__(self, path: str, remember: int = 400_000):
        from tokenizers import Tokenizer, models

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.suffix = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        # per spelling: 1 if a token inside a word, 2 if a token that ends one, 3 if both
        self.kinds = {token: 1 for token in vocabulary if not token.endswith(self.suffix)}
        for token in vocabulary:
            if token.endswith(self.suffix):
                token = token.removesuffix(self.suffix)
                self.kinds[token] = self.kinds.get(token, 0) | 2
        self.longest = max(map(len, self.kinds))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = models.BPE(vocab=vocabulary, merges=merges)
        self.follows: dict[tuple[str, str], bool] = {}
        self.closes: dict[tuple[str, str], bool] = {}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or "(?!)")
        # of words as written, and of pieces as the vocabulary spells them
        self.known: dict[str, list[int]] = {}
        self.learned: dict[str, list[int]] = {}
        self.remember = remember

    def _may_follow(self, a: str, b: str) -> bool:
        if (a, b) not in self.follows:
            self.follows[a, b] = [t.value for t in self.inner.tokenize(a + b)] == [a, b]
        return self.follows[a, b]

    def _may_close(self, a: str, b: str) -> bool:
        if (a, b) not in self.closes:
            self.closes[a, b] = [t.value for t in self.tokenizer.model.tokenize(a + b)] == [a, b + self.suffix]
        return self.closes[a, b]

    def pieces(self, pieces: set[str]) -> None:
        """Learn, for pieces that the tokenizer never splits further, the tokens of each prefix if the text ended there.

        In sorted order a piece starts like the one before it, so only the prefixes that are new get computed.
        """
        kinds, longest, follows, closes = self.kinds, self.longest, self.follows, self.closes
        last, inner, ended, previous = [""], [0], [0], ""
        for piece in sorted(pieces):
            shared = 0
            for one, two in zip(previous, piece):
                if one != two:
                    break
                shared += 1
            del last[shared + 1 :], inner[shared + 1 :], ended[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                token = count = None
                for start in range(max(0, end - longest), end):
                    part = piece[start:end]
                    kind = kinds.get(part)
                    if kind is None:
                        continue
                    pair = last[start], part
                    if token is None and kind & 1 and (not start or (follows[pair] if pair in follows else self._may_follow(*pair))):
                        token, inside = part, inner[start] + 1
                    if count is None and kind & 2 and (not start or (closes[pair] if pair in closes else self._may_close(*pair))):
                        count = inner[start] + 1
                    if token is not None and count is not None:
                        break
                last.append(token)
                inner.append(inside)
                ended.append(count)
            self.learned[piece] = [1, 2, ended[3]] if piece in LONG_CONTRACTIONS else ended[1:]
            previous = piece

    def _plain(self, text: str) -> list[int]:
        """The tokens up to each character of a text without special tokens, split by the tokenizer's own rules."""
        normal, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        begins = [i for i, c in enumerate(text) if not i or not joins_previous(c)]
        groups = [text[a:b] for a, b in zip(begins, [*begins[1:], len(text)])]
        forms = [normal(group) for group in groups]
        whole = "".join(forms)
        pieces = split(whole)
        self.pieces({piece for piece, _ in pieces if piece not in self.learned})
        # the tokens if the text ended after so many characters of its normal form; white space adds none
        tokens = [0]
        for piece, (start, end) in pieces:
            tokens += [tokens[-1]] * (start + 1 - len(tokens))
            before, size, table = tokens[-1], 0, self.learned[piece]
            for character in whole[start:end]:
                size += len(character.encode())
                tokens.append(before + table[size - 1])
        tokens += [tokens[-1]] * (len(whole) + 1 - len(tokens))
        starts = [start for _, (start, _) in pieces]
        counts, place = [], 0
        for group, form in zip(groups, forms):
            for size in range(1, len(group)):
                part = normal(group[:size])
                if form.startswith(part):
                    counts.append(tokens[place + len(part)])
                    continue
                # without its later marks the character is another one, which changes the last two pieces at most
                since = bisect_left(starts, place)
                start = starts[max(0, since - 2)] if since else 0
                changed = split(whole[start:place] + part)
                counts.append(tokens[start] + sum(len(self.tokenizer.model.tokenize(piece)) for piece, _ in changed))
            place += len(form)
            counts.append(tokens[place])
        return counts

    def _any_word(self, word: str) -> list[int]:
        """The counts of the prefixes of any word, one for each byte."""
        counts, start, before = [], 0, 0
        for special in self.special.finditer(word):
            # cut before its last character, a special token is plain text
            plain = [0, *self._plain(word[start : special.end() - 1])]
            counts += [before + n for n in plain[1:]]
            before += plain[special.start() - start] + 1
            counts.append(before)
            start = special.end()
        counts += [before + n for n in self._plain(word[start:])]
        return [n for character, n in zip(word, counts) for _ in character.encode()]

    def words(self, words: list[str]) -> list[list[int]]:
        """Per word the counts of its prefixes, one for each byte; inside a character, that of the whole character."""
        known, learned = self.known, self.learned
        if max(len(known), len(learned)) > self.remember:
            known.clear()
            learned.clear()
        regular, missing = [], set()
        for word in words:
            if word in known:
                continue
            if word.isalpha() and word.isascii() and word.islower():
                pieces = [word]
            elif "<|" not in word and REGULAR.fullmatch(word):
                pieces = [byte_name(piece) for piece in PIECES.findall(word.lower())]
            else:
                known[word] = self._any_word(word)
                continue
            regular.append((word, pieces))
            missing.update(pieces)
        self.pieces({piece for piece in missing if piece not in learned})
        for word, pieces in regular:
            counts = learned[pieces[0]]
            for piece in pieces[1:]:
                before = counts[-1]
                counts = counts + [before + n for n in learned[piece]]
            known[word] = counts
        return [known[word] for word in words]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The count at every byte of the texts' joint buffer, and each text's bounds in it."""
        words, distinct, place = distinct_words(texts)
        found = self.words(distinct)
        sizes = np.array([len(f) for f in found], np.int64)
        table = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        ends = np.cumsum(sizes)
        total = np.append(0, np.cumsum(table[ends[place] - 1]))
        text_start = np.repeat(total[words.first[:-1]], np.diff(words.first))
        before, after = total[:-1] - text_start, total[1:] - text_start
        counts = np.zeros(int(words.bounds[-1]), np.uint32)
        # white space keeps the count of the word before it, up to the next word or text
        limits = np.append(words.starts[1:], words.bounds[-1])
        text_end = np.repeat(words.bounds[1:], np.diff(words.first))
        spans = np.minimum(limits, text_end) - words.starts
        counts[ragged(words.starts, spans)] = np.repeat(after, spans)
        per_word = sizes[place]
        counts[ragged(words.starts, per_word)] = table[ragged((ends - sizes)[place], per_word)] + np.repeat(before, per_word).astype(np.uint32)
        return counts, words.bounds


def longest_prefix(text: bytes, prefix_tokens: bytes, budget: int) -> int:
    """The most bytes of ``text`` (in UTF-8) that hold at most ``budget`` tokens, cut between characters."""
    data = np.frombuffer(text, np.uint8)
    counts = np.frombuffer(prefix_tokens, "<u4")
    whole = np.append((data[1:] & 0xC0) != 0x80, True) if len(data) else np.zeros(0, bool)
    fits = np.flatnonzero(whole & (counts <= budget))
    return int(fits[-1]) + 1 if len(fits) else 0


def count_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_tokens, prefix_tokens``.

    ``prefix_tokens`` has one little-endian uint32 per byte of the text: the tokens of
    the text up to and including that byte, for cuts between characters.  Needs ``doc_id``
    and ``text``; other columns are ignored, and every row gives a row.  A NULL text counts as empty.
    """

    def run(batches):
        counter = PrefixCounter(tokenizer_path)
        for batch in text_slices(batches, "text"):
            counts, bounds = counter.texts(batch.column("text"))
            sizes = np.diff(bounds)
            last = np.where(sizes > 0, counts[np.maximum(bounds[1:], 1) - 1] if len(counts) else 0, 0)
            tables = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(counts.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(last, pa.int64()), tables],
                ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, prefix_tokens binary"
    )


ship_by_value(__name__)
