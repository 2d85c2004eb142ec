"""Fill-in-the-middle forms against a plain version, on texts made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from social_stream.llm import fill_middle
from social_stream.llm.text_bytes import bytes_of


def plainly(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form, output = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < suffix_first
                    else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return len(lines), form, len(prefix), len(middle), output


def texts():
    draw = random.Random(3)
    passage = "".join(draw.choice("abc é語𝄞\n.") for _ in range(9000))
    made = [None, "", "\n", "\n\n\n", "no line end", "a\r\nb\u2028c\x85d\n", "mark <M> inside", "<P", "x" * 70_000,
            "x\n" * 40_000, passage, "more " + passage, passage[:5000] + "\n" + passage]
    # Markers at every place near the ends of chunks.
    made += ["語" * (i % 7) + passage[:2000 + 97 * i] + "<S>" + passage for i in range(12)]
    return made + ["".join(draw.choice("ab\n") for _ in range(draw.randrange(40))) for _ in range(150)]


@pytest.mark.parametrize("percent,suffix_first", [(100, 50), (40, 0)])
def test_forms_equal_the_plain_version(spark, percent, suffix_first):
    rows = [(i if i % 9 else None, t, "x", 1.5) for i, t in enumerate(texts())] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, row double")
    made = fill_middle.fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first)
    assert made.columns == ["doc_id", "text", "row", "n_lines", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(
            r.doc_id, r.text, percent, suffix_first)
        assert r.restored == (r.text or "")
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_fall_into_the_same_chunks():
    import pyarrow as pa
    draw = random.Random(5)
    passage = "".join(draw.choice("abcdefgh ") for _ in range(60_000))
    whole = [passage, "another beginning " + passage]
    data, offsets = bytes_of(pa.array(whole))
    ends = fill_middle.chunk_ends(data, offsets)
    chunks = [{whole[k].encode()[a - s:b - s] for a, b in zip([s, *e], e)}
              for k, (s, e) in enumerate(zip(offsets[:-1].tolist(), ends))]
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0]) > 10
    assert max(np.diff([0, *ends[0]])) <= fill_middle.MOST


def test_the_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(fill_middle, "CACHE_BYTES", 1000)
    cache = fill_middle.ChunkCache(fill_middle.Markers())
    for i in range(100):
        assert cache[b"%05d\n" % i * 10].line_ends.tolist() == list(range(6, 61, 6))
    assert sum(map(len, cache.chunks)) == cache.size <= 1000
