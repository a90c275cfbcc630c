"""Which near copies are found, and which row of each group stays."""

import corpus_pipeline
from farebox.llm import key_filter, near_duplicates


def numbered(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_bands_and_sieve_fit_the_limit():
    assert near_duplicates.banding(85) == (24, 6)
    for percent in (50, 80, 85, 95, 100):
        bands, rows = near_duplicates.banding(percent)
        assert bands * rows <= near_duplicates.MINIMA
        assert (1 - (percent / 100) ** rows) ** bands <= 2e-5


def test_training_text_holds_no_copies_of_80_percent(spark):
    # 200 and 196 shingles with 178 in common: 81.7 %.
    rows = [(1, numbered(0, 204)), (2, numbered(22, 204) + " " + numbered(900, 918)), (3, numbered(2000, 2100))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_copies(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert near_duplicates.keep_first_copies(documents).count() == 3


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = (numbered(at, at + 60) for at in (0, 100, 200, 300))
    rows = [(1, one), (1, one), (None, one), (2, one), (2, two), (None, three), (None, three),
            (None, three.upper()), (3, four), (4, four + " end")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.keep_first_copies(documents).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == sorted(
        [(one, 1), (two, 2), (three, None), (four, 3)])


def test_documents_without_copies_are_not_shuffled(spark):
    rows = [(i, numbered(100 * i, 100 * i + 60)) for i in range(1, 200)]
    documents = spark.createDataFrame([*rows, (200, rows[0][1]), (201, rows[1][1] + " end")], "doc_id long, text string")
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = [r.doc_id for r in near_duplicates.keep_first_copies(documents).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    assert kept == list(range(1, 200))


def test_key_filter_passes_every_row_with_a_key(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) AS id", "id % 3 AS part")
    keys = rows.where("id IS NULL OR id % 10 = 0").selectExpr("id AS key", "part AS key_part")
    flags = key_filter.flag_keys(rows, ["id", "part"], keys, ["key", "key_part"])
    listed = "(id IS NULL OR id % 10 = 0)"
    assert flags.where(listed).where("may_match").count() == 2001
    assert flags.count() == 20_000
    assert flags.where(f"NOT {listed} AND may_match").count() < 20
