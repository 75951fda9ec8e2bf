"""The corpus pipeline on a small table: what each stage drops and what is packed at the end."""

import corpus_pipeline

PROSE = [
    "The old man walked to the sea and sat on a stone by the water to look at the ships that came from the north in the cold of the morning",
    "In the garden of the house there was a tree that had been planted by the father of the woman who lived there with a cat and two dogs",
]


def test_stages(spark, tmp_path):
    texts = [*PROSE, PROSE[0], None, "", "12 34", "short text", "### | %%% " * 30]
    rows = [(i, text, "en", "s", None) for i, text in enumerate(texts)]
    rows += [(100 + i, PROSE[i % 2] + f" and then number {i} of the many things that were said", "en", "s", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    columns = docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    kept = {row["doc_id"] for row in docs.collect()}
    assert {0, 1} <= kept and not kept & {2, 3, 4, 5, 6, 7}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row["doc_id"] for row in packed.collect()} == kept
