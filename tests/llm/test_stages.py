"""Every stage of the corpus pipeline on made-up odd rows: nulls, repeats, empty tables and clashing column names."""

import os

import pytest

import corpus_pipeline
from saldo.llm import language, token_counts
from saldo.llm.exact_dedup import exact_duplicates
from saldo.llm.licences import licence_labels
from saldo.llm.near_dedup import similar_documents

# Names that the operators use for columns of their own.
CLASHES = ["key", "label", "site", "n", "lines", "line", "window", "words", "bands", "block", "place", "page",
           "bucket", "slots", "hits", "clean", "text_key", "item_id", "class_id", "kept", "score", "quality", "last"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHES)
PROSE = " ".join(f"word{i}" for i in range(300))
ITEM = "which river runs past the old mill on its way from the green hills to the grey sea"
ROWS = [(1, None, None, None), (2, "", "en", "a"), (None, f"{PROSE} end", "en", "a"), (3, PROSE * 40, "en", None),
        (3, PROSE * 40, "en", None), (4, PROSE, "en", "a"), (5, f"{PROSE} more", None, "b"), (6, f"So {ITEM} then", "en", "b")]


@pytest.fixture
def docs(spark):
    return lambda rows: spark.createDataFrame([(*r, None, *CLASHES) for r in rows], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(4, 1), (None, 1), (5, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(("stage", "gone"), [
    (corpus_pipeline.good_quality, []), (corpus_pipeline.own_lines, []), (corpus_pipeline.one_of_similar, [2, 4, 5]),
    (corpus_pipeline.without_benchmark, [6]), (corpus_pipeline.weighted_sources, [])])
def test_stage_keeps_odd_rows_and_all_columns(spark, docs, folder, stage, gone):
    out = stage(spark, docs(ROWS), folder)
    assert out.columns[:len(CLASHES) + 5] == docs([]).columns
    rows = out.collect()
    assert {r.doc_id for r in rows} == {r[0] for r in ROWS} - set(gone)
    assert all(r[c] == c for r in rows for c in CLASHES)
    assert stage(spark, docs([]), folder).count() == 0


@pytest.mark.parametrize("rows", [[], ROWS])
def test_operators_give_one_row_per_document(docs, rows):
    table = docs(rows)
    for operator in (exact_duplicates, licence_labels, similar_documents):
        assert operator(table).count() == len(rows)
    found = language.languages(table, language.learn_profiles(table)).collect()
    assert sorted(r.lang_pred for r in found) == sorted("en" if r[1] else "und" for r in rows)


def test_tokens_of_missing_texts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = {r.doc_id: (r.n_bytes, r.n_tokens > 0, r.over_limit) for r in token_counts.token_counts(docs(ROWS), path).collect()}
    assert found[1] == found[2] == (0, False, False) and found[3] == (len(PROSE) * 40, True, True)
