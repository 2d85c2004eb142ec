from social_stream.operators import activity as act
from social_stream.plans import post_stats

SCHEMA = "post_id long, person_id long, t long, kind string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_engaged_people_golden(spark):
    comments = [(16, 2, 1), (16, 5, 0), (17, 5, 0), (22, 5, 0), (23, 11, 0), (23, 10, 2),
                (25, 10, 0), (26, 11, 0), (27, 10, 0)]
    likes = [(16, 1, 3), (22, 3, 0), (27, 3, 0)]
    rows = [(p, u, t, "comment") for t, p, u in comments] + [(p, u, t, "like") for t, p, u in likes]
    got = act.engaged_people(frame(spark, rows), period=10, step=5).collect()
    by_tick = {}
    for r in got:
        by_tick.setdefault(r.tick, {})[r.post_id] = r.people
    assert by_tick[20] == {1: [3], 2: [1], 5: [0]}
    assert by_tick[25] == {1: [3], 2: [1], 3: [0], 5: [0], 10: [2], 11: [0]}
    assert by_tick[30] == {3: [0], 5: [0], 10: [0, 2], 11: [0]}
    assert set(by_tick[35]) == {3, 10, 11}
    assert set(by_tick) == {20, 25, 30, 35}


def test_open_window_ends(spark):
    got = act.active_posts(frame(spark, [(1, 1, 20, "like")]), period=10, step=5).collect()
    assert [r.tick for r in got] == [25]


def test_revival_and_expiry(spark):
    rows = frame(spark, [(1, 1, 1, "like"), (1, 1, 31, "like")])
    revived = act.active_posts(rows, period=10, step=5, expiry_step=5).collect()
    assert sorted(r.tick for r in revived) == [5, 10, 35, 40]
    dead = act.active_posts(rows, period=10, step=5, revive=False, expiry_step=5).collect()
    assert sorted(r.tick for r in dead) == [5, 10]


def test_repeated_like_counts_once(spark):
    rows = frame(spark, [(4, 9, 100, "like"), (4, 9, 200, "like")])
    people = act.engaged_user_counts(rows, period=1000, step=100).collect()
    assert {r.tick: r.engaged_users for r in people}[300] == 1
    counts = act.comment_counts(rows, period=1000, step=100).collect()
    assert all(r.comments == 0 and r.replies == 0 for r in counts)


def test_lifetime_counts_not_windowed(spark):
    rows = frame(spark, [(1, 1, 10, "comment"), (1, 2, 500, "reply"), (1, 3, 900, "like")])
    got = {r.tick: (r.comments, r.replies)
           for r in act.comment_counts(rows, period=150, step=100).collect()}
    assert got[100] == (1, 0) and got[600] == (1, 1) and got[1000] == (1, 1)
    assert 300 not in got


def test_written_statistics_equal_the_returned_ones(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    post_stats.write_post_stats(spark, root, str(tmp_path))
    written = post_stats.stats_union(spark.read.parquet(f"{tmp_path}/counts"),
                                     spark.read.parquet(f"{tmp_path}/people"))
    returned = post_stats.post_stats(spark, root)
    assert written.exceptAll(returned).count() == 0 and written.count() == returned.count() > 0


def test_engaged_people_are_not_shuffled_once_per_tick(spark):
    rows = [(1, person, 100 * person, act.LIKE) for person in (3, 2, 1)]
    got = act.engaged_people(frame(spark, rows), 150, 100)
    assert {(r.tick, tuple(r.people)) for r in got.collect()} == {
        (200, (1,)), (300, (1, 2)), (400, (1, 2, 3))}
    assert "hashpartitioning(tick" not in got._jdf.queryExecution().toString()
