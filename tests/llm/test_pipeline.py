"""Each stage of the corpus pipeline on a small table with odd rows, and all of them together."""

import pytest

import corpus_pipeline
from adpulse.llm.decontamination import remove_leaks

SCHEMA = "doc_id long, text string, lang string, score string, row int, lang_pred int"

# Made up: two invented languages, copies, a shared passage, an item of a benchmark, null and empty texts.
PASSAGE = "the quick survey of the northern harbours was finished before the first ships came in from the sea last autumn"
ITEM = "which of the seven rivers of the invented country runs north before it turns to the sea near the capital"
TEXTS = [
    (1, f"an opening line of the first text\n{PASSAGE}\nand its end", "en"),
    (2, f"some other beginning of another text\n{PASSAGE}\nwith another end", None),
    (3, " ".join(f"word{i} follows" for i in range(60)), "en"),
    (4, " ".join(f"word{i} follows" for i in range(59)) + " word59 ends", "en"),
    (5, f"a quiz: {ITEM}?", "en"),
    (6, "ñandu osa mar quelo", "xx"),
    (7, None, "en"),
    (8, "", None),
    (9, "12 34 !", "en"),
    (None, "a text without an id", "en"),
    (10, "said twice", "en"),
    (10, "said twice", "en"),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, lang, f"s{k}", k, k) for k, (i, t, lang) in enumerate(TEXTS)], SCHEMA)


@pytest.fixture
def base_dir(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def _numbers(rows):
    return sorted(r.row for r in rows)


def test_language_stage_names_missing_languages_and_keeps_other_columns(spark, docs, base_dir):
    found = _stage("language identification")(spark, docs, base_dir)
    assert found.columns == docs.columns
    rows = found.collect()
    assert _numbers(rows) == [0, 1, 2, 3, 4, 5, 9, 10, 11]
    assert all(r.score == f"s{r.row}" and r.lang_pred == r.row for r in rows)
    assert {r.doc_id: r.lang for r in rows}[2] == "en"


def test_line_stage_removes_the_later_passage(spark, docs, base_dir):
    found = _stage("line deduplication")(spark, docs, base_dir)
    assert found.columns == docs.columns
    texts = {r.row: r.text for r in found.collect()}
    assert texts == {k: t for k, (_, t, _) in enumerate(TEXTS)} | {1: "some other beginning of another text\nwith another end"}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs, base_dir):
    assert _numbers(_stage("near-duplicate removal")(spark, docs, base_dir).collect()) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11]


def test_benchmark_stage_drops_documents_with_items(spark, docs, base_dir):
    assert _numbers(_stage("benchmark decontamination")(spark, docs, base_dir).collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 11]


def test_all_stages_together_and_an_empty_table(spark, base_dir, tmp_path):
    packed = corpus_pipeline.run(spark, base_dir).collect()
    assert sorted(str(r.doc_id) for r in packed) == sorted(map(str, [1, 2, 3, 6, None, 10, 10]))
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    (tmp_path / "empty").mkdir()
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{base_dir}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_texts_stay_where_they_are_when_leaks_are_removed(spark, documents):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with tables too large for it
    try:
        docs = documents({1: "one two three four five six seven", 2: "something else"})
        left = remove_leaks(docs, spark.createDataFrame([(1, "two three four five six")], "item_id long, text string"))
        assert "SortMergeJoin" not in left._jdf.queryExecution().toString()
        assert {1, 2} & {r.doc_id for r in left.collect()} == {2}
    finally:
        spark.conf.set(setting, before)


def test_a_text_is_sent_once_for_its_language(spark):
    docs = spark.createDataFrame([(1, "the cat sat", "en"), (2, "die Katze sitzt", None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert "_text" not in found._jdf.queryExecution().toString()
    assert {(r.doc_id, r.text, r.lang) for r in found.collect()} == {(1, "the cat sat", "en"), (2, "die Katze sitzt", "en")}
