"""Removal of passages that documents share, down to single bytes.

A byte is removed when it lies in a string of ``length`` bytes that also starts in a document with a
smaller id. Every window of that length names one short byte run inside it, the one with the smallest
hash, as its anchor. Equal windows have equal anchors, so only windows whose anchor occurs in several
documents can repeat. Their surroundings meet by anchor, and a suffix array over them finds the equal
windows.

Texts are dealt into blocks by id. To ship little, blocks first ask which of their anchors occur
elsewhere, then which of the pieces around these a smaller id has whole. Only one copy of each piece is
sent on to the suffix arrays. Whole pieces are told apart by 96 bits of hashes.

The suffix array is built by grouping. The Lyndon prefix of a suffix ends where the next smaller
suffix begins. Suffixes with the same Lyndon prefix form a group, the groups' order is that of their
prefixes, and the order within a group follows from the order of the suffixes behind the prefixes. One
pass over the growing array, along previous-smaller pointers, therefore sorts all groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_stream.llm.jaccard_join import whole_groups
from social_stream.llm.text_bytes import MIX, SpanHasher, bytes_of, mix

#: Bytes of an anchor, as its hash reads them.
ANCHOR = 20
#: Above this many documents, an anchor's windows meet one by one and not all in one group.
COMMON = 1024
#: Texts are dealt into blocks of about this many bytes at most.
BLOCK_BYTES = 4 << 20
HALF = np.uint64(32)


def suffix_order(texts: list[bytes]) -> tuple[list[int], list[int]]:
    """The suffixes of all texts in lexicographic order: the text's number and the start in it.

    Suffixes end with their text. A suffix that another one begins with comes first."""
    # One place more for each text stands for its end, the smallest suffix.
    joined = b"\0".join([*texts, b""])
    next_smaller, previous_smaller = [0] * len(joined), [-1] * len(joined)
    prefixes = [b""] * len(joined)
    owner, begin, ends = [], [], []
    for number, text in enumerate(texts):
        start = len(owner)
        end = start + len(text)
        begin.append(start)
        ends.append(end)
        owner += [number] * (len(text) + 1)
        for i in range(end - 1, start - 1, -1):
            after = i + 1
            prefix = joined[i:after]
            while after < end and prefix < prefixes[after]:
                previous_smaller[after] = i
                prefix += prefixes[after]
                after = next_smaller[after]
            next_smaller[i], prefixes[i] = after, prefix
    # Where the next suffix of each group goes.
    slot, filled = Counter(prefixes), 0
    for prefix in sorted(slot):
        slot[prefix], filled = filled, filled + slot[prefix]
    order = ends + [0] * (len(joined) - len(ends))
    for suffix in order:
        i = suffix - 1
        # All suffixes whose next smaller one this is are now the next of their groups.
        while i >= 0 and next_smaller[i] == suffix:
            prefix = prefixes[i]
            place = slot[prefix]
            order[place], slot[prefix] = i, place + 1
            i = previous_smaller[i]
    order = order[len(ends):]
    return [owner[i] for i in order], [i - begin[owner[i]] for i in order]


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``text, first, last, hash``: each anchor with the first and last window that name it.

    Texts shorter than ``length`` have none. Positions count from the start of ``data``."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    # Three words of 8 bytes, the last two of which overlap, cover the 20 bytes of an anchor.
    words = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,)) * MIX
    words ^= words >> HALF
    hashes = words[:-12] * MIX
    for more in (words[8:-4], words[12:]):
        hashes += more
        hashes *= MIX
        hashes ^= hashes >> HALF
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint32)
    width, wanted = 1, length - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    at = least.astype(np.uint32)
    # Runs of windows with the same anchor, cut where a text's windows begin and end.
    windows = np.diff(offsets) - length + 1
    begin = offsets[:-1][windows > 0]
    edge = np.concatenate(([True], at[1:] != at[:-1], [True]))
    edge[begin] = edge[begin + windows[windows > 0]] = True
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    inside = first + length <= offsets[text + 1]
    text, first, last = text[inside], first[inside], last[inside]
    return text, first, last, hashes[at[first]]


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch, joined."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(start[1:] > end[:-1]) + 1
    return start[np.append(0, new)], end[np.append(new - 1, len(end) - 1)]


class Block:
    """The texts of a block with their anchors, in an order that depends on the texts alone."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        table = table.filter(table.column("id").is_valid()).combine_chunks()
        text = table.column("text").cast(pa.large_string()).combine_chunks()
        self.length, self.buckets = length, buckets
        self.ids = table.column("id").to_numpy()
        self.data, self.offsets = bytes_of(text)
        self.text, self.first, self.last, self.anchor = anchors(self.data, self.offsets, length)
        spread = mix(self.anchor)
        # A bucket and 32 more bits stand for an anchor. A mix-up only causes a comparison too many.
        self.tags, self.tag = np.unique(
            (self.bucket(spread) << HALF) | (spread & np.uint64(0xFFFFFFFF)), return_inverse=True)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> HALF) * np.uint64(self.buckets)) >> HALF

    def documents(self) -> np.ndarray:
        """How many texts hold each tag, up to 255."""
        pairs = np.unique(self.tag * len(self.offsets) + self.text)
        counts = np.bincount(pairs // len(self.offsets), minlength=len(self.tags))
        return np.minimum(counts, 255).astype(np.uint8)

    def find_pieces(self, replies: pa.Table) -> None:
        """Set the pieces of text around shared anchors, ordered by content and id.

        All windows of an anchor make one piece; those of a common anchor are pieces of their own."""
        state = read_replies(replies, self.bucket_edges(self.tags >> HALF))[self.tag]
        common, plain = state == 2, state == 1
        counts = (self.last - self.first + 1)[common]
        single = np.repeat(self.first[common] - (np.cumsum(counts) - counts), counts) + np.arange(
            counts.sum())
        start = np.concatenate((self.first[plain], single))
        end = np.concatenate((self.last[plain], single)) + self.length
        text = np.concatenate((self.text[plain], np.repeat(self.text[common], counts)))
        content = SpanHasher(self.data)(start, end)
        anchor = np.concatenate((self.anchor[plain], np.repeat(self.anchor[common], counts)))
        key = np.concatenate((self.anchor[plain], content[plain.sum():]))
        order = np.lexsort((self.ids[text], anchor, content))
        self.start, self.end, self.owner, self.content, self.around, self.key = (
            x[order] for x in (start, end, text, content, anchor, key))
        new = np.append(True, (self.content[1:] != self.content[:-1])
                        | (self.around[1:] != self.around[:-1]))[:len(order)]
        #: The first piece of each content, which has the smallest id, and each piece's content.
        self.distinct, self.number = np.flatnonzero(new), np.cumsum(new) - 1

    def bucket_edges(self, buckets: np.ndarray) -> np.ndarray:
        return np.searchsorted(buckets, np.arange(self.buckets + 1).astype(np.uint64))


def read_replies(replies: pa.Table, edges: np.ndarray) -> np.ndarray:
    """The state of every value of a block, 0 where no reply came."""
    state = np.zeros(edges[-1], np.uint8)
    for bucket, reply in zip(replies.column("bucket").to_pylist(), replies.column("reply").to_pylist()):
        state[edges[bucket]:edges[bucket + 1]] = np.frombuffer(reply, np.uint8)
    return state


def packed(block: int, edges: np.ndarray, columns: list[np.ndarray]) -> pa.Table:
    """One row for each bucket that has values, with the bytes of each column's values."""
    used = np.flatnonzero(np.diff(edges))
    values = [[c[edges[b]:edges[b + 1]].tobytes() for b in used] for c in columns]
    return pa.table([pa.array(np.full(len(used), block)), pa.array(used.astype(np.int64)),
                     *[pa.array(v, pa.binary()) for v in values]],
                    names=["block", "bucket", *"abc"[:len(columns)]])


def _replies(sent: DataFrame, kinds: list[type], answer: Callable[..., np.ndarray]) -> DataFrame:
    """``block, bucket, reply``: the state of each value sent, where any isn't 0.

    ``answer`` sees all values of a bucket. Blocks send each value once, so frequent ones stay few. All
    readers share the last shuffle, so each answer is computed once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket = table.column("bucket").to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
            for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
                rows = table.slice(lo, hi - lo)
                columns = [rows.column(c).to_pylist() for c in "abc"[:len(kinds)]]
                sizes = np.array([len(x) for x in columns[0]]) // np.dtype(kinds[0]).itemsize
                state = answer(*[np.frombuffer(b"".join(c), k) for c, k in zip(columns, kinds)])
                ends = np.cumsum(sizes)
                told = np.flatnonzero(np.add.reduceat(state, ends - sizes, dtype=np.int64))
                raw = state.astype(np.uint8).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("block").combine_chunks().take(pa.array(told)),
                     pa.array(np.full(len(told), bucket[lo])),
                     pa.array([raw[ends[i] - sizes[i]:ends[i]] for i in told], pa.binary())],
                    names=["block", "bucket", "reply"])

    return (sent.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "block long, bucket long, reply binary").repartition("block"))


def _shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Replies that tell which anchors several documents hold (1), or very many (2)."""
    def send(table: pa.Table) -> pa.Table:
        block = Block(table, length, buckets)
        return packed(table.column("block")[0].as_py(), block.bucket_edges(block.tags >> HALF),
                      [block.tags.astype(np.uint32), block.documents()])

    def answer(tags: np.ndarray, documents: np.ndarray) -> np.ndarray:
        _, number = np.unique(tags, return_inverse=True)
        total = np.bincount(number, documents)[number]
        return (total > 1).astype(np.uint8) + (total > COMMON)

    sent = texts.groupBy("block").applyInArrow(send, "block long, bucket long, a binary, b binary")
    return _replies(sent, [np.uint32, np.uint8], answer)


def _repeated_pieces(texts: DataFrame, shared: DataFrame, length: int, buckets: int) -> DataFrame:
    """Replies that tell which pieces around shared anchors a smaller id of another block has whole."""
    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, length, buckets)
        block.find_pieces(replies)
        first = block.distinct
        return packed(
            table.column("block")[0].as_py(), block.bucket_edges(block.bucket(block.content[first])),
            [block.content[first], block.around[first].astype(np.uint32), block.ids[block.owner[first]]])

    def answer(content: np.ndarray, around: np.ndarray, ids: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, around, content))
        content, around = content[order], around[order]
        new = np.append(True, (content[1:] != content[:-1]) | (around[1:] != around[:-1]))
        state = np.empty(len(ids), np.uint8)
        state[order] = ~new
        return state

    sent = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send, "block long, bucket long, a binary, b binary, c binary")
    return _replies(sent, [np.uint64, np.uint32, np.int64], answer)


def _surroundings(texts: DataFrame, shared: DataFrame, repeated: DataFrame, length: int,
                  buckets: int) -> DataFrame:
    """``key, id, start, end, piece``: the windows of shared anchors, which meet by ``key``.

    Of equal pieces, only those of the smallest id are sent. The others are known to repeat and come
    without a piece."""
    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, length, buckets)
        about = replies.column("about").to_numpy()
        block.find_pieces(replies.filter(pa.array(about == 0)))
        first = block.distinct
        known = read_replies(replies.filter(pa.array(about == 1)),
                             block.bucket_edges(block.bucket(block.content[first])))
        ids = block.ids[block.owner]
        gone = (known == 1)[block.number] | (ids > ids[first][block.number])
        # A gap of one between texts keeps the spans of neighbours apart.
        start, end = merged(*((x + block.owner)[gone] for x in (block.start, block.end)))
        of = np.searchsorted(block.offsets + np.arange(len(block.offsets)), start, "right") - 1
        start, end = start - of, end - of
        sent = np.flatnonzero(~gone)
        raw = block.data.tobytes()
        pieces = [raw[a:b] for a, b in zip(block.start[sent].tolist(), block.end[sent].tolist())]
        whose = np.concatenate((block.owner[sent], of))
        key = np.concatenate((block.key[sent], mix(start.astype(np.uint64))))
        start = np.concatenate((block.start[sent], start)) - block.offsets[whose]
        end = np.concatenate((block.end[sent], end)) - block.offsets[whose]
        return pa.table([pa.array(key.view(np.int64)), pa.array(block.ids[whose]), pa.array(start),
                         pa.array(end), pa.array(pieces + [None] * len(of), pa.binary())],
                        names=["key", "id", "start", "end", "piece"])

    replies = shared.withColumn("about", F.lit(0)).union(repeated.withColumn("about", F.lit(1)))
    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        cut, "key long, id long, start long, end long, piece binary")


def repeated_windows(pieces: list[bytes], ids: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Number of the piece and start of every window that a piece with a smaller id holds too."""
    last = [len(piece) - length for piece in pieces]
    run: list[tuple[int, int]] = []
    window = b""
    for number, start in zip(*suffix_order(pieces)):
        if start > last[number]:
            continue
        own = pieces[number][start:start + length]
        if own != window:
            if len(run) > 1:
                least = min(ids[k] for k, _ in run)
                yield from ((k, s) for k, s in run if ids[k] > least)
            run, window = [], own
        run.append((number, start))
    if len(run) > 1:
        least = min(ids[k] for k, _ in run)
        yield from ((k, s) for k, s in run if ids[k] > least)


def spans_of(windows: Iterable[tuple[int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of the spans that windows of the same number cover together."""
    number, start, end = -1, 0, 0
    for k, s in sorted(windows):
        if k != number or s > end:
            if number >= 0:
                yield number, start, end
            number, start = k, s
        end = s + length
    if number >= 0:
        yield number, start, end


def _repeated_spans(met: DataFrame, length: int) -> DataFrame:
    """``id, start, end`` of all bytes that repeat; spans may overlap."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, ids, start, end = (table.column(c).to_numpy() for c in ("key", "id", "start", "end"))
            pieces = table.column("piece").combine_chunks()
            known = pieces.is_null().to_numpy(zero_copy_only=False)
            contents, owners = pieces.to_pylist(), ids.tolist()
            out = [np.stack((ids[known], start[known], end[known]))]
            edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            several = np.flatnonzero(np.diff(edges) > 1)
            found: list[tuple[int, int, int]] = []
            for lo, hi in zip(edges[several].tolist(), edges[several + 1].tolist()):
                first: dict[bytes, list[int]] = {}
                for row, piece in enumerate(contents[lo:hi], lo):
                    if piece is None:
                        continue
                    rows = first.setdefault(piece, [row])  # rows of a key ascend by id
                    if owners[rows[0]] < owners[row]:
                        found.append((ids[row], start[row], end[row]))
                    elif rows[0] != row:
                        rows.append(row)
                if len(first) > 1:
                    own = list(first.values())
                    least = [owners[rows[0]] for rows in own]
                    for k, s, e in spans_of(repeated_windows(list(first), least, length), length):
                        found += [(ids[r], start[r] + s, start[r] + e) for r in own[k]]
            if found:
                out.append(np.array(found, np.int64).T)
            owner, start, end = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(start), pa.array(end)],
                                             names=["id", "start", "end"])

    return (met.repartition("key").sortWithinPartitions("key", "id")
            .mapInArrow(compare, "id long, start long, end long"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 50) -> DataFrame:
    """``id_column, kept, n_bytes, n_removed, n_spans`` for every row of ``docs``.

    ``kept`` holds the bytes that stay, which may cut through a character. A byte goes when it lies in
    a string of ``length`` bytes that also starts in the text of a smaller id, judged on the input.
    ``n_spans`` counts the runs of removed bytes. Null texts count as empty; texts shorter than
    ``length`` stay whole, and so do rows with a null id. Ids are whole numbers and should be
    distinct: rows that share an id lose what repeats in any of them. Other columns are ignored.
    """
    if length < ANCHOR:
        raise ValueError(f"passages must have at least {ANCHOR} bytes")
    number, text = F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit(""))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # Each block sends a row to each bucket, so more blocks than even tasks need would cost more rows.
    blocks = max(4 * partitions, size // BLOCK_BYTES)
    buckets = max(partitions, size // (16 * BLOCK_BYTES))

    def block_of(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")

    # All steps use this one shuffle of the texts.
    texts = docs.select(block_of(F.coalesce(number, F.xxhash64(text))), number.alias("id"),
                        text.alias("text")).repartition("block")
    shared = _shared_anchors(texts, length, buckets)
    repeated = _repeated_pieces(texts, shared, length, buckets)
    spans = _repeated_spans(_surroundings(texts, shared, repeated, length, buckets), length)

    def remove(table: pa.Table, spans: pa.Table) -> pa.Table:
        spans = spans.sort_by("id")
        owner, start, end = (spans.column(c).to_numpy() for c in ("id", "start", "end"))
        ids = table.column("id")
        known = ids.fill_null(0).to_numpy()
        lows, highs = np.searchsorted(owner, known), np.searchsorted(owner, known, "right")
        highs = np.where(ids.is_valid().to_numpy(), highs, lows)
        rows = []
        for text, lo, hi in zip(table.column("text"), lows.tolist(), highs.tolist()):
            text = text.as_py().encode()
            first, last = merged(start[lo:hi], np.minimum(end[lo:hi], len(text)))
            edges = [0, *np.stack((first, last), 1).ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(text), len(text) - len(kept), len(first)))
        kept, *numbers = zip(*rows) if rows else ((),) * 4
        return pa.table([ids, pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in numbers]],
                        names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = spans.select(block_of(F.col("id")), "id", "start", "end")
    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        remove, "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    ).withColumnRenamed("id", id_column)
