from social_stream.sources.static_files import load_static_files, static_rows

# Made-up listings; the comments tell what is wrong with a row.
FILES = {
    "persons": [
        "1|Ann|Lee|female|1990-01-02|2012-02-01T00:00:00.250Z|1.2.3.4|Chrome",
        '1|"A|""n\nn"|Lee|female|1990-01-02|2012-02-01T02:00:00.5+02:00|1.2.3.4|Chrome',
        "1|Late|Lee|Female|1990-01-02|2012-02-01T00:00:00Z|1.2.3.4|Chrome",  # gender
        "2|Bo|Lee|male|1990-02-30|2012-02-01T00:00:00Z|1.2.3.4|Chrome",      # date
        "3|Cy|Lee|male|1990-01-02|2012-02-01T00:00:00Z|1.2.3.4",             # field missing
        "-4|Di|Lee|male|1990-01-02|2012-02-01T00:00:00Z|1.2.3.4|Chrome",     # id
    ],
    "forums": ["7||2012-02-01T00:00:00Z", "8| Cats |2012-02-01T00:00:00Z", "9|Dogs|2012-02-01"],
    "places": ["5|Rome|http://x|city", "6|Mars|http://y|planet"],
    "forum_members": ["7|1|2012-02-01T00:00:00Z", "7|1|2012-02-02T00:00:00Z", "9|1|2012-02-01T00:00:00Z"],
    "person_knows": ["1|99|2012-02-01T00:00:00Z", "2|1|2012-02-01T00:00:00Z"],
}


def test_good_rows_load_and_bad_rows_go(spark, tmp_path):
    for table, lines in FILES.items():
        (tmp_path / f"{table}.csv").write_text("\n".join(["a|header", *lines]) + "\n")
    rows = static_rows(load_static_files(spark, {t: str(tmp_path / f"{t}.csv") for t in FILES}))
    assert {tuple(r) for r in rows.selectExpr("kind", "id", "other_id", "name",
                                              "unix_millis(created) % 1000").collect()} == {
        ("person", 1, None, 'A|"n\nn', 500), ("forum", 7, None, "", 0), ("forum", 8, None, " Cats ", 0),
        ("place", 5, None, "Rome", None), ("member", 7, 1, None, None), ("friend", 1, 99, None, None)}
    assert rows.where("kind = 'person'").selectExpr(
        "date_format(created, 'yyyy-MM-dd HH')").first()[0] == "2012-02-01 00"
    assert rows.count() == 6
