import pytest

import corpus_pipeline
from tickframe.llm.near_dedup import keep_one_per_group

SHARED = "This sentence of the benchmark has more than thirteen words, so one whole window of it can be found again."
BODY = " ".join(f"part{i}" for i in range(60))
# Made-up documents: one plain, one equal to it, one near copy, one from the benchmark, and odd ones.
ROWS = [(1, BODY), (2, BODY), (3, BODY + " end"), (4, SHARED), (5, None), (6, ""), (7, "A line that stands in two documents.\nfirst"),
        (8, "A line that stands in two documents.\nsecond"), (8, "A line that stands in two documents.\nsecond"),
        (9, "A line that stands in two documents.")]
NAMES = ["_words", "_keep", "_drop", "_lines", "toxicity", "overlap_words", "n_hit", "contaminated", "keep", "owner", "drop", "h1",
         "lines_removed", "doc"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("i", SHARED), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(*r, *NAMES) for r in ROWS], "doc_id long, text string, " + ", ".join(f"{n} string" for n in NAMES))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


EXPECTED = {
    "toxicity": ROWS,  # without labels nothing is known to be toxic
    "line_dedup": [(1, BODY), (4, SHARED), (5, None), (6, ""), (7, ROWS[6][1]), (8, "second"), (8, "second")],
    "near_dedup": [(1, BODY), (4, SHARED), (5, None), (7, ROWS[6][1]), (8, ROWS[7][1]), (8, ROWS[7][1]), (9, ROWS[9][1])],
    "decontamination": [r for r in ROWS if r[0] != 4],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_stage(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted([tuple(r)[:2] for r in rows], key=str) == sorted(EXPECTED[name], key=str)
    assert all(tuple(r)[2:] == tuple(NAMES) for r in rows)
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_whole_pipeline(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == [1, 5, 7, 8, 8]
    assert {r.doc_id: r.decoded for r in rows}[5] == ""


def test_group_without_ids_keeps_its_copies(spark):
    docs = spark.createDataFrame([(None, BODY), (None, BODY)], "doc_id long, text string")
    assert keep_one_per_group(docs).count() == 2
