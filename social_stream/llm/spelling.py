"""Group the spelling variants of a vocabulary: words that are one edit apart.

Two words one edit apart agree on all but one of three pieces. So every word is listed under what surrounds
each of its pieces, and only words of one list can be near each other. A list holds words that differ in a
few characters at most, so it stays short however large the vocabulary is.

Each list is sorted and scanned with the rows of the edit matrix, of which a band of two cells is enough.
Words that share a prefix lie side by side, so a row that is worked out for a prefix serves the whole range
of words that begin with it. The length of the prefix that neighbours in the list share says where ranges
divide. A range whose prefix is more than one edit away is skipped as a whole. All words of a list are
looked up in the same scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_stream.llm.exact_dedup import fold_ascii
from social_stream.session import materialize, release

PIECES = 3
#: Words looked up in one scan, and list entries held at a time; they bound the memory.
TOGETHER, HELD = 2048, 1 << 15


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of ``text``, with A-Z in lower case."""
    return F.regexp_extract_all(fold_ascii(text), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` for the words of at least ``min_length`` characters that occur ``min_count`` times."""
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _lists(words: DataFrame) -> DataFrame:
    """``last, width, members``: lists of ``words`` (word, n) that agree around one piece.

    ``width`` is the length of that piece in the shorter words of the list, and ``last`` tells whether it is
    a word's last one. Members are sorted by the piece."""
    size = F.length("word")
    places = []
    for longer in (0, 1):  # a word meets those of its own length, and of one character more or less
        shorter = size - longer
        for i in range(PIECES):
            start, end = F.floor(shorter * i / PIECES), F.floor(shorter * (i + 1) / PIECES)
            tail = shorter - end
            places.append(F.struct(
                shorter.alias("shorter"), F.lit(i).alias("piece"), (end - start).cast("int").alias("width"),
                F.substring("word", F.lit(1), start.cast("int")).alias("head"),
                F.substring("word", (size - tail + 1).cast("int"), tail.cast("int")).alias("tail"),
                F.substring("word", (start + 1).cast("int"), (size - tail - start).cast("int")).alias("rest")))
    listed = words.select("word", "n", F.explode(F.array(*places)).alias("at")).where("at.shorter >= 0")
    key = [F.col(f"at.{c}").alias(c) for c in ("shorter", "piece", "width", "head", "tail")]
    members = F.sort_array(F.collect_list(F.struct("at.rest", "word", "n")))
    return listed.groupBy(*key).agg(members.alias("members")).where(F.size("members") > 1).select(
        (F.col("piece") == PIECES - 1).alias("last"), "width", "members")


def scan(words: list[str], lists: np.ndarray, widths: np.ndarray, last: np.ndarray
         ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions of ``words`` in the same list that are one edit apart, each pair once.

    ``words`` are sorted within each list, and ``lists`` has the number of each word's list. ``widths`` and
    ``last`` are those of ``_lists``, one for each list. An edit at the end of a piece that isn't the last belongs to
    the next piece, so such pairs are left out.
    """
    count = len(words)
    sizes = np.fromiter(map(len, words), np.int64, count)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters = np.concatenate((letters, np.zeros(2, np.uint32)))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    first = np.searchsorted(lists, np.arange(len(widths) + 1))

    # The characters that each word shares with the one before it in its list (-1 for the first).
    shared = np.where(np.concatenate(([True], lists[1:] != lists[:-1])), -1, 0)
    same = np.flatnonzero(shared == 0)
    while len(same):
        at = shared[same]
        same = same[(at < np.minimum(sizes[same], sizes[same - 1]))
                    & (letters[starts[same] + at] == letters[starts[same - 1] + at])]
        shared[same] += 1

    queries = np.flatnonzero(sizes == widths[lists])
    for begin in range(0, len(queries), TOGETHER):
        word = queries[begin:begin + TOGETHER]
        low, high = first[lists[word]], first[lists[word] + 1]
        even, ahead = np.zeros(len(word), np.int64), np.full(len(word), 2)  # the band of row 0
        agreed = np.zeros(len(word), np.int64)  # characters before the first difference
        depth = 0
        while len(word):
            # The word that ends here is the first of its range.
            ended = sizes[low] == depth
            edits = np.where(sizes[low] == sizes[word], even, ahead)
            inner = last[lists[word]] | (agreed < sizes[word])
            twice = (sizes[low] == sizes[word]) & (low <= word)
            near = ended & (edits == 1) & inner & ~twice
            if near.any():
                yield word[near], low[near]
            low = low + ended
            # Divide each range by its next character.
            borders = np.flatnonzero(shared == depth)
            border = np.searchsorted(borders, low, "right")
            inside = np.maximum(np.searchsorted(borders, high) - border, 0)
            parts = np.where(low < high, inside + 1, 0)
            source = np.repeat(np.arange(len(word)), parts)
            nth = np.arange(len(source)) - np.repeat(np.cumsum(parts) - parts, parts)
            padded = np.concatenate((borders, [count]))
            low, high = (np.where(nth == 0, low[source], padded[border[source] + nth - 1]),
                         np.where(nth == parts[source] - 1, high[source],
                                  padded[np.minimum(border[source] + nth, len(borders))]))
            word, even, ahead, agreed = word[source], even[source], ahead[source], agreed[source]
            # The next row of the band, for the character that the range shares.
            letter = letters[starts[low] + depth]
            here = (depth < sizes[word]) & (letter == letters[starts[word] + np.minimum(depth, sizes[word])])
            behind = letter == letters[starts[word] + max(depth - 1, 0)]
            ahead = np.minimum(ahead + ~behind, even + 1)
            agreed = agreed + (here & (even == 0))
            even = np.where(depth < sizes[word], even + ~here, 2)
            depth += 1
            alive = (np.minimum(even, ahead) <= 1) & ~((high - low == 1) & (low == word))
            word, low, high = word[alive], low[alive], high[alive]
            even, ahead, agreed = even[alive], ahead[alive], agreed[alive]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every word of ``words`` (word, n; distinct) with every other that is exactly one
    inserted, deleted or replaced character away. Each pair comes in both directions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("members").offsets.to_numpy()
            start = 0
            while start < len(batch):  # whole lists, as many as HELD allows
                end = max(int(np.searchsorted(offsets, offsets[start] + HELD, "right")) - 1, start + 1)
                part = batch.slice(start, end - start)
                members = part.column("members").flatten()
                rest, word, n = members.flatten()
                lists = np.repeat(np.arange(end - start), np.diff(offsets[start:end + 1]))
                for a, b in scan(rest.to_pylist(), lists, part.column("width").to_numpy(),
                                 part.column("last").to_numpy(zero_copy_only=False)):
                    a, b = np.concatenate((a, b)), np.concatenate((b, a))
                    yield pa.RecordBatch.from_arrays([word.take(pa.array(a)), word.take(pa.array(b)),
                                                      n.take(pa.array(b))], names=["word", "near", "near_n"])
                start = end

    return _lists(words).mapInArrow(run, "word string, near string, near_n long")


def group_variants(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``vocabulary`` (word, n).

    ``n_near`` counts the words one edit away. The most frequent of them (of equals, the first in character
    order) is the word's ``form``, with ``form_n`` occurrences, if it has ``ratio`` times as many as the word. ``root``
    is where the word's forms lead: the last of them, or the word itself if it has none.

    Null words are left out, and rows that repeat a word are added up. Other columns are ignored, and an
    empty table gives an empty result.
    """
    words = materialize(vocabulary.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.sum("n").cast("long").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    chosen = -F.col("best.less") >= ratio * F.col("n")
    forms = materialize(words.join(nearest, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, -F.col("best.less")).alias("form_n")),
        "word-forms")
    release(words)
    roots = _roots(forms)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the words with a form. Each round doubles the number of forms followed.

    Forms grow in frequency, so they never lead back to a word."""
    state = materialize(forms.where("form is not null").select("word", F.col("form").alias("root"),
                                                                F.lit(True).alias("moved")), "word-roots")
    while not state.where("moved").isEmpty():
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(state.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        release(state)
        state = followed
    return state.select("word", "root")
