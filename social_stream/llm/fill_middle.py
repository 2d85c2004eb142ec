"""Fill-in-the-middle training documents, cut at line ends found from memoized chunk summaries.

A text is divided into content-defined chunks: a rolling hash of the last 32 bytes decides where one
ends, so passages that several texts share fall into the same chunks. What a chunk holds (its line
ends, its characters, whether a marker is in it) is worked out once per task and kept in a bounded
cache, keyed by the chunk's bytes, so that equal chunks are found by comparison and not by digest.
Adding up the summaries of a text's chunks gives its number of lines, and leads to the bytes and
characters at which any line ends, without reading the text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_stream.llm.text_bytes import BASE, blocks, bytes_of, mix

FEWEST, MOST = 256, 16_384  # bytes of a chunk; the last one of a text may be shorter
CUT = np.uint32((1 << 11) - 1)  # a chunk ends where these bits of the hash are 0: every 2 KB or so
CACHE_BYTES = 32 << 20
#: A pseudo-random number for every byte value.
GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)).astype(np.uint32)


class Markers(NamedTuple):
    """The strings that precede prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Chunk(NamedTuple):
    """What a chunk adds to the text that holds it."""

    chars: int
    marked: bool
    line_ends: np.ndarray  # bytes up to the end of each line that ends in the chunk
    line_chars: np.ndarray  # the same in characters


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """Where the chunks of every text end, as offsets into ``data``."""
    rolling = GEAR[data]
    for shift in (1, 2, 4, 8, 16):  # each step doubles the number of bytes that a hash covers
        rolling[shift:] += rolling[:-shift] << np.uint32(shift)
    proposed = np.flatnonzero((rolling & CUT) == 0) + 1
    result = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        first, last = np.searchsorted(proposed, [start + FEWEST, end])
        ends, at = [], start
        for cut in [*proposed[first:last].tolist(), end]:
            while cut - at > MOST:
                at += MOST
                ends.append(at)
            if cut - at >= FEWEST or cut == end > at:
                ends.append(cut)
                at = cut
        result.append(ends)
    return result


class ChunkCache:
    """Summaries of the chunks seen last, within ``CACHE_BYTES`` of chunk bytes."""

    def __init__(self, markers: Markers):
        self.markers = [m.encode() for m in markers]
        self.chunks: dict[bytes, Chunk] = {}
        self.size = 0

    def marked(self, data: bytes) -> bool:
        return any(m in data for m in self.markers)

    def __getitem__(self, data: bytes) -> Chunk:
        found = self.chunks.get(data)
        if found is None:
            values = np.frombuffer(data, np.uint8)
            chars = np.cumsum((values & 0xC0) != 0x80)  # all bytes but continuations begin a character
            ends = np.flatnonzero(values == 10)
            found = Chunk(int(chars[-1]), self.marked(data), ends + 1, chars[ends])
            self.chunks[data] = found
            self.size += len(data)
            while self.size > CACHE_BYTES:
                oldest = next(iter(self.chunks))
                self.size -= len(oldest)
                del self.chunks[oldest]
        return found


class Lines:
    """The line ends of one text, from the summaries of its chunks."""

    def __init__(self, text: bytes, ends: list[int], cache: ChunkCache):
        self.starts = [0, *ends]
        self.chunks = [cache[text[a:b]] for a, b in zip(self.starts, ends)]
        self.before = np.cumsum([0, *(len(c.line_ends) for c in self.chunks)])
        self.chars_before = np.cumsum([0, *(c.chars for c in self.chunks)])
        self.count = int(self.before[-1]) + (len(text) > 0 and not text.endswith(b"\n"))
        reach = max(map(len, cache.markers)) - 1
        self.marked = (any(c.marked for c in self.chunks)
                       or any(cache.marked(text[max(end - reach, 0):end + reach]) for end in ends[:-1]))

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and characters of the first ``line`` lines."""
        if line == 0:
            return 0, 0
        if line > self.before[-1]:  # the last line has no line feed
            return self.starts[-1], int(self.chars_before[-1])
        k = int(np.searchsorted(self.before, line)) - 1
        i = line - self.before[k] - 1
        return (self.starts[k] + int(self.chunks[k].line_ends[i]),
                int(self.chars_before[k] + self.chunks[k].line_chars[i]))


def draws(id_column: str, seed: int) -> Column:
    """Four numbers below 2^32 that depend on the id and the seed alone; a null id counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    digest = F.sha2(name, 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


ADDED = "n_lines long, form string, prefix_chars long, middle_chars long, output string"


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50, markers: Markers = Markers(),
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or their columns ``keep``) with ``n_lines, form, prefix_chars, middle_chars, output``.

    Two line ends drawn by a hash of the id cut the text into prefix, middle and suffix. ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as it is,
    for all but ``percent`` of the documents, for empty texts and for those that hold a marker. Such
    texts have no ``prefix_chars`` and ``middle_chars``, the lengths in characters.

    A null text counts as empty. Repeated rows give repeated rows, an empty table gives an empty one,
    and input columns named like a result column are replaced.
    """
    added = T.StructType.fromDDL(ADDED)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    rows = docs.select(F.struct(F.lit(0).alias("none"), *[F.col(c) for c in kept]).alias("row"),
                       F.coalesce(text_column, F.lit("")).alias("text"), draws(id_column, seed).alias("draws"))

    def arrange(text: bytes, ends: list[int], draw: list[int], cache: ChunkCache) -> tuple:
        lines = Lines(text, ends, cache)
        if not text or lines.marked or draw[2] % 100 >= percent:
            return lines.count, "plain", None, None, text
        first, second = sorted(d % (lines.count + 1) for d in draw[:2])
        (a, prefix_chars), (b, chars) = lines.end_of(first), lines.end_of(second)
        begin, then, last = cache.markers
        if draw[3] % 100 < suffix_first_percent:
            form, parts = "spm", (then, text[b:], begin, text[:a], last, text[a:b])
        else:
            form, parts = "psm", (begin, text[:a], then, text[b:], last, text[a:b])
        return lines.count, form, prefix_chars, chars - prefix_chars, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(markers)
        for block in blocks(batches, "text"):
            data, offsets = bytes_of(block.column("text"))
            whole = data.tobytes()
            made = [arrange(whole[a:b], [e - a for e in ends], draw, cache) for a, b, ends, draw in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), chunk_ends(data, offsets),
                block.column("draws").to_pylist())]
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*made), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([block.column("row"), *columns], names=["row", *added.names])

    schema = T.StructType([rows.schema["row"], *added.fields])
    return rows.mapInArrow(run, schema).select(
        *[F.col("row").getField(c).alias(c) for c in kept], *added.names)


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
    return order.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
