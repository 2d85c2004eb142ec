from social_stream.operators import threads

COMMENTS = "comment_id long, reply_to_post_id long, reply_to_comment_id long"


def resolve(spark, comments, posts, **kw):
    c = spark.createDataFrame(comments, COMMENTS)
    p = spark.createDataFrame([(x,) for x in posts], "post_id long")
    out = threads.resolve_threads(c, p, **kw).collect()
    return {r.comment_id: (r.status, r.post_id, r.depth) for r in out}


def test_golden_linking(spark):
    # Posts 1-3; comments answer posts or comments, some before their parents.
    comments = [(1, 1, None), (2, 3, None), (3, None, 2), (4, None, 1), (5, None, 3),
                (6, None, 2)]
    got = resolve(spark, comments, [1, 2, 3])
    assert {k: v[1] for k, v in got.items()} == {1: 1, 2: 3, 3: 3, 4: 1, 5: 3, 6: 3}
    assert got[5][2] == 3 and got[1][2] == 1


def test_orphans_and_reasons(spark):
    comments = [
        (10, None, None),      # no parent
        (11, 99, None),        # unknown post
        (12, None, 10),        # below a comment without parent
        (13, None, 500),       # unknown comment
        (14, None, 13),        # below an unknown comment
        (15, None, 16), (16, None, 15),  # a cycle
        (17, None, 15),        # into the cycle
        (18, 99, 20),          # unknown post but a known parent comment
        (20, 1, None),
        (21, 1, 20),           # both parents: linked through the post, still a reply
    ]
    got = resolve(spark, comments, [1])
    reasons = {k: v[0] for k, v in got.items()}
    assert reasons == {10: "no_parent", 11: "unknown_post", 12: "orphan_parent",
                       13: "unknown_comment", 14: "unknown_comment", 15: "cycle", 16: "cycle",
                       17: "cycle", 18: "linked", 20: "linked", 21: "linked"}
    assert got[18][1:] == (1, 2) and got[21][1:] == (1, 1)


def test_deep_chain_listed_before_parents(spark):
    depth = 200
    comments = [(1000 + i, None, 1000 + i - 1) for i in range(depth, 0, -1)]
    comments.append((1000, 7, None))
    got = resolve(spark, comments, [7])
    assert all(v[0] == "linked" and v[1] == 7 for v in got.values())
    assert got[1000 + depth][2] == depth + 1


def test_large_ids_link_exactly(spark):
    top = 2**63 - 1
    comments = [(top - 4, None, top - 3), (top - 3, None, top - 2), (top - 2, top, None)]
    got = resolve(spark, comments, [top])
    assert {k: v[:2] for k, v in got.items()} == {top - k: ("linked", top) for k in (2, 3, 4)}
