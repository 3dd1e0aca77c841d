"""End-to-end pipeline tests on synthetic documents, with one case targeting each stage."""

import numpy as np

import corpus_pipeline
from peerlens.llm.queries import PACKING_VOCABULARY
from peerlens.llm.storage import materialize
from peerlens.runtime import create_small_df
from tests.llm.helpers import documents, replace_words, reference_token_ids, random_text

ITEM = random_text("item", 20)
PASSAGE = random_text("passage", 51)


def write_tables(spark, data_dir, docs):
    docs = docs.selectExpr(
        "*", "if(doc_id % 2 = 0, 'xx', NULL) AS lang", "length(text) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(spark, [(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    clean_text = random_text("clean", 200)
    long_text = random_text("long", 20_000)
    texts = [
        clean_text,
        long_text,
        None,
        "",
        "12 34",
        clean_text,
        replace_words(clean_text, 100),
    ]
    prefix_a = random_text("left", 60) + ":"
    prefix_b = random_text("right", 60) + ";"
    texts += [prefix_a + PASSAGE, prefix_b + PASSAGE, f"{random_text(1, 40)} {ITEM}"]
    docs = write_tables(
        spark, tmp_path, documents(spark, texts, (1, long_text), (None, "no id"))
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        doc_ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert doc_ids_by_stage[:2] == [{0, 1, 5, 6, 7, 8, 9, None}, {0, 1, 7, 8, 9}]
    assert doc_ids_by_stage[2:] == [{0, 1, 7, 8, 9}, {0, 1, 7, 8}, {0, 1, 7, 8}]
    packed = b"".join(row.ids for row in docs.orderBy("doc_id", "start").collect())
    expected = [
        reference_token_ids(PACKING_VOCABULARY, text)
        for text in (clean_text, long_text, prefix_a, prefix_b)
    ]
    assert np.frombuffer(packed, "<u4").tolist() == np.concatenate(expected).tolist()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_drops_contaminated_document_after_item_is_partially_stripped(spark, tmp_path):
    words = random_text("long item", 59).split()
    texts = [
        f"{random_text(n, 50)} {' '.join(words[:n])} {random_text(-n - 1, 50)}"
        for n in (59, 38)
    ]
    benchmark_df = create_small_df(
        spark, [(0, " ".join(words))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    stripped_df = materialize(
        corpus_pipeline.strip_repeated_passages(spark, documents(spark, texts), "")
    )
    remaining_text = stripped_df.filter("doc_id = 0").first().text
    assert (
        " ".join(words[-20:]) in remaining_text
        and " ".join(words[5:30]) not in remaining_text
    )
    clean_df = corpus_pipeline.drop_contaminated(spark, stripped_df, str(tmp_path))
    assert [row.doc_id for row in clean_df.collect()] == [1]
