"""Field parsers on text that is nearly right; all of it is made up for the test."""

from pyspark.sql import functions as F

from social_stream.functions import parsing
from social_stream.plans import threads


def parsed(spark, parser, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return [r[0] for r in rows.coalesce(1).sortWithinPartitions("i").select(parser(F.col("s"))).collect()]


def test_a_final_newline_is_no_part_of_a_field(spark):
    assert parsed(spark, parsing.as_id, "9", "9\n") == [9, None]
    assert parsed(spark, parsing.is_ipv4, "1.2.3.4", "1.2.3.4\n") == [True, False]
    assert [d is None for d in parsed(spark, parsing.as_date, "2012-02-29", "2012-02-29\n",
                                      "2011-02-29")] == [False, True, True]
    assert parsed(spark, parsing.id_list, "[1, 2]", "[1, 2]\n", "[1,2]", "[]", "[1, ]", "[", "") == [
        [1, 2], None, None, [], None, None, []]


def test_event_times_with_any_offset(spark):
    def seconds(s):
        return F.unix_seconds(parsing.event_time(s))

    assert parsed(spark, seconds, "1970-01-02T00:00:00Z", "1970-01-02T00:00:00.9+19:00",
                  "1970-01-02t00:00:01-23:59", "1970-01-02T00:00:00Z\n", "1970-01-02T00:00:00+24:00",
                  "1970-02-30T00:00:00Z", "1970-01-02") == [
        86400, 18000, 86400 + 86341, None, None, None, None]


def test_long_id_lists(spark):
    ids = list(range(100_000))
    assert parsed(spark, parsing.id_list, str(ids)) == [ids]


def test_depths_add_up_to_thread_sizes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    depths = threads.thread_depth_histogram(spark, root).groupBy("post_id").agg(F.sum("comments"))
    sizes = threads.thread_sizes(spark, root).select("post_id", F.col("comments") + F.col("replies"))
    assert sorted(depths.collect()) == sorted(sizes.collect())
