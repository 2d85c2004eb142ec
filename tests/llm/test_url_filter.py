"""Url verdicts, by rules and by learnt path templates, on urls made up for the test."""

import random

from pyspark.sql import functions as F

from social_stream.llm import skew, url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "com/a": "block", "known.net/good/": "allow",
         "known.net/bad/": "block"}


def test_parts_and_rules(spark):
    rows = [
        ("https://A.Example.ORG/es/1?x=/y#z", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://É.org?q=://b.com/a", "É.org", "", None, None),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/abc\n/d", "com", "/abc\n/d", "com/a", "block"),
        ("http://u@h.com:80/a", "u@h.com:80", "/a", None, None),
        ("no scheme.org/es/", "", "", None, None), (None, "", "", None, None), ("://", "", "", None, None),
        ("http://x.org/" + "s/" * 20_000, "x.org", "/" + "s/" * 20_000, "org/", "allow")]
    pages = spark.createDataFrame([(r[0], "mine") for r in rows * 2], "url string, path string")
    got = url_filter.judge_urls(pages, RULES).collect()
    expected = {r[0]: r[1:] for r in rows}
    assert len(got) == len(rows) * 2
    for r in got:
        host, path, rule, verdict = expected[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_learn_from_labelled_urls(spark):
    draw = random.Random(1)
    rows = []
    for i in range(4000):
        section, kind = draw.choice(["shop", "forum", "news"]), draw.choice(["win", "read"])
        name = "".join(draw.choice("abcdefghij") for _ in range(9))
        bad = kind == "win" and section != "news"
        rows.append(("one.com", f"/{section}/{name}/{kind}/{i}", int(bad)))
    for i in range(500):  # another host has the opposite record
        rows.append(("two.com", f"/shop/x{i}/win", 0))
    rows += [("new.com", f"/{'ab'[i % 2]}/{i}", None) for i in range(100)]  # without any known url
    urls = spark.createDataFrame(rows, "host string, path string, truth int")
    urls = urls.withColumn("shape", url_filter.path_shape(F.col("path"))).withColumn(
        "rejected", F.when(F.crc32(F.col("path").cast("binary")) % 4 == 0, F.col("truth")))
    risks = url_filter.template_risks(urls)
    judged = urls.join(risks, ["host", "shape"]).where("rejected is null and truth is not null")
    wrong = judged.where((F.col("risk") >= 0.5).cast("int") != F.col("truth")).count()
    assert wrong == 0 and judged.count() > 3000
    assert risks.where("host = 'new.com'").agg(F.countDistinct("template"), F.countDistinct("risk")).first() == (2, 1)
    # Names that few urls share became a wildcard, and sections with the same record one branch.
    templates = {r.template for r in risks.where("host = 'one.com'").select("template").distinct().collect()}
    assert "/forum|shop/*/win/*" in templates and len(templates) <= 6


def test_join_with_a_heavy_key(spark):
    rows = spark.range(5000).withColumn("key", F.when(F.col("id") % 3 > 0, F.lit(-1)).otherwise(F.col("id") % 999))
    table = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("key <> 3").withColumn(
        "value", F.col("key") * 2)
    got = skew.join_weighted(rows, table, ["key"], "n", most=50)
    assert got.columns == ["id", "key", "value"] and got.count() == 5000
    assert got.where("not (value <=> if(key = 3, null, key * 2))").count() == 0
