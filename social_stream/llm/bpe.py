"""Byte-pair encoding and decoding as streaming transducers.

A merge list has a sufficient lookahead: a token that ends that many bytes before the end of what has
been read stays the same whatever follows. Encoding therefore needs a window of the text only. It
emits tokens once they are stable and goes on from the end of the last one. Decoding turns token bytes
into text with a state machine that holds at most one unfinished character.

The pieces of text that merges never cross (words, numbers, punctuation, white space) are encoded
together: in each round, every piece merges its best pair. Pieces met before come from a cache of
limited size.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_stream.llm.text_bytes import add_columns

#: How byte-level vocabularies cut a text into pieces before merging: words, English endings after an
#: apostrophe, numbers, punctuation, white space. The commonest comes first.
PIECES = (r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files: the byte's own
    Latin-1 character where it is visible, else the next free one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token that can still change it.

    What follows the window can change the token at its end, which is at most as long as the longest
    one. From there a change travels left only by a later merge (q, y): q ends where the changed part
    begins, and y begins with the token that stood there before. Such chains have rising ranks, so
    the longest one follows from a single pass over the merges, last one first.
    """
    furthest: dict[bytes, int] = {}
    longest_chain = longest_token = 0
    for left, right in reversed(merges):
        reach = len(left) + furthest.get(left, 0)
        longest_chain = max(longest_chain, reach)
        longest_token = max(longest_token, len(left) + len(right))
        for n in range(1, len(right) + 1):
            if furthest.get(right[:n], 0) < reach:
                furthest[right[:n]] = reach
    return longest_chain + longest_token


class _Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class BytePairEncoding:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON description."""

    def __init__(self, description: str, cached_pieces: int = 200_000):
        self.description, self.cached_pieces = description, cached_pieces

    def __reduce__(self):
        return BytePairEncoding, (self.description, self.cached_pieces)

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoding:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def _loaded(self) -> dict:
        """Tables for merging and decoding; made once in each worker."""
        given = json.loads(self.description)
        byte_of = printable_bytes()
        ids = given["model"]["vocab"]
        special = {t["content"]: t["id"] for t in given.get("added_tokens", [])}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in special}
        tokens |= {i: t.encode() for t, i in special.items()}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in given["model"]["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        single = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            single[b] = ids[c]
        split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        tables = {"tokens": tokens, "special": special, "split": split, "single": single,
                  "keys": keys[order], "rank": order, "merged": merged,
                  "pieces": regex.compile(PIECES),
                  "lookahead": sufficient_lookahead([(tokens[ids[a]], tokens[ids[b]])
                                                     for a, b in pairs])}
        left, right = np.divmod(np.arange(1 << 16), 256)
        tables["byte_ranks"] = self._rank(single[left], single[right], tables)
        return tables

    @staticmethod
    def _rank(left: np.ndarray, right: np.ndarray, tables: dict) -> np.ndarray:
        """Place of each pair in the merge list, or the list's length for a pair not in it."""
        keys = (left << 32) | right
        place = np.minimum(np.searchsorted(tables["keys"], keys), len(tables["keys"]) - 1)
        return np.where(tables["keys"][place] == keys, tables["rank"][place], len(tables["merged"]))

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after the other, and how many each has."""
        t = self._loaded
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        none = len(t["merged"])
        symbols = t["single"][raw]
        rank = np.full(len(raw), none)
        rank[:-1] = t["byte_ranks"][raw[:-1].astype(np.int64) * 256 + raw[1:]]
        rank[:-1][owner[:-1] != owner[1:]] = none
        done_symbols, done_owners = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, starts)
            best = np.repeat(best, np.diff(np.append(starts, len(owner))))
            finished = best == none
            if finished.any():
                done_symbols.append(symbols[finished])
                done_owners.append(owner[finished])
            chosen = (rank == best) & ~finished
            # Of equal pairs that overlap, as in "aaa", the first, third, ... merge.
            run = np.arange(len(chosen))
            begins = chosen & ~np.append(False, chosen[:-1])
            run -= np.maximum.accumulate(np.where(begins, run, 0))
            chosen &= run % 2 == 0
            symbols[chosen] = t["merged"][rank[chosen]]
            stays = ~finished & ~np.append(False, chosen[:-1])
            symbols, owner, rank, chosen = (x[stays] for x in (symbols, owner, rank, chosen))
            # Only a merged symbol's pairs, to its right and to its left, have a new rank.
            new = np.flatnonzero(chosen | np.append(chosen[1:], False))
            rank[new] = none
            new = new[new + 1 < len(owner)]
            new = new[owner[new] == owner[new + 1]]
            rank[new] = self._rank(symbols[new], symbols[new + 1], t)
        if not done_symbols:
            return np.empty(0, np.int64), np.zeros(len(pieces), np.int64)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(pieces))

    def stream(self, piece: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Token ids of one piece that arrives in parts, as soon as they are stable.

        Holds the part just read and the lookahead, however long the piece is."""
        t = self._loaded
        window = b""
        for part in piece:
            window += part
            if len(window) <= 2 * t["lookahead"]:
                continue
            ids, _ = self._merge([window])
            ends = np.cumsum([len(t["tokens"][i]) for i in ids])
            stable = int(np.searchsorted(ends, len(window) - t["lookahead"], "right"))
            if stable:
                yield ids[:stable]
                window = window[ends[stable - 1]:]
        if window:
            yield self._merge([window])[0]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and how many each text has."""
        t = self._loaded
        if len(getattr(self, "_codes", ())) > self.cached_pieces or not hasattr(self, "_codes"):
            self._codes = _Numbered()
            self._ids, self._counts = np.empty(0, np.int32), np.empty(0, np.int64)
        codes, known = self._codes, len(self._codes)
        order, pieces_per_text = [], []
        for text in texts:
            before = len(order)
            for k, part in enumerate(t["split"].split(text) if t["split"] else [text]):
                found = [part] if k % 2 else t["pieces"].findall(part)
                order += map(codes.__getitem__, found)
            pieces_per_text.append(len(order) - before)
        self._learn(list(codes)[known:] if known < len(codes) else [])
        order = np.array(order, np.int64)
        counts = self._counts[order]
        starts = (np.cumsum(self._counts) - self._counts)[order]
        before = np.cumsum(counts) - counts
        ids = self._ids[np.repeat(starts - before, counts) + np.arange(counts.sum())]
        total = np.append(0, np.cumsum(counts))
        ends = np.cumsum(pieces_per_text, dtype=np.int64)
        return ids, np.diff(np.append(0, total[ends]))

    def _learn(self, pieces: list[str]) -> None:
        """Add the tokens of new pieces to the cache."""
        t = self._loaded
        raw = [p.encode() for p in pieces]
        step = 2 * t["lookahead"]
        alone = {i: np.array([t["special"][p]]) for i, p in enumerate(pieces) if p in t["special"]}
        alone |= {i: np.concatenate(list(self.stream(b[k:k + step] for k in range(0, len(b), step))))
                  for i, b in enumerate(raw) if len(b) > 2 * step and i not in alone}
        ids, counts = self._merge([b"" if i in alone else b for i, b in enumerate(raw)])
        if alone:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, own in alone.items():
                parts[i], counts[i] = own, len(own)
            ids = np.concatenate(parts)
        self._ids = np.append(self._ids, ids.astype(np.int32))
        self._counts = np.append(self._counts, counts)

    def decode(self, ids: Iterable[int], at_once: int = 1 << 16) -> str:
        """The text of some tokens. Bytes that are not valid UTF-8 become U+FFFD."""
        tokens, state = self._loaded["tokens"], codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.asarray(ids).tolist()
        text = [state.decode(b"".join(map(tokens.__getitem__, ids[k:k + at_once])))
                for k in range(0, len(ids), at_once)]
        return "".join([*text, state.decode(b"", True)])


def encode_texts(docs: DataFrame, encoding: BytePairEncoding, text: str = "text",
                 ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text, ``array<int>``.

    Null and empty texts have no tokens. Special tokens written in a text become their own id. An
    input column named like ``ids`` is replaced. ``keep`` limits the input columns that are returned.
    """
    def encode(texts: pa.Array) -> list[pa.Array]:
        flat, counts = encoding.encode(texts.to_pylist())
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))]

    return add_columns(docs, F.coalesce(F.col(text), F.lit("")), f"`{ids}` array<int>", encode,
                       keep=keep)


def decode_ids(docs: DataFrame, encoding: BytePairEncoding, ids: str = "token_ids",
               text: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the text of the token ids. Null becomes an empty text."""
    def decode(packed: pa.Array) -> list[pa.Array]:
        return [pa.array([encoding.decode(x) for x in packed.to_numpy(zero_copy_only=False)],
                         pa.string())]

    none = F.array().cast("array<int>")
    return add_columns(docs, F.coalesce(F.col(ids), none), f"`{text}` string", decode, keep=keep)


def joined(ids: Column) -> Column:
    """Decimal ids with commas between them."""
    return F.array_join(ids.cast("array<string>"), ",")
