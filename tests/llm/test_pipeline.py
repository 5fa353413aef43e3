import corpus_pipeline
from riskatlas.llm.exact_dedup import exact_copies
from riskatlas.llm.near_dedup import near_copies


def test_stages_take_effect_in_turn(spark, medium):
    docs = first = spark.read.parquet(f"{medium}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, medium).cache()
        assert docs.columns == first.columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == 4
    assert exact_copies(docs).where("not kept").count() == near_copies(docs).where("not kept").count() == 0
    encoded = corpus_pipeline.run(spark, medium)
    assert encoded.count() > 0 and encoded.where("size(ids) = 0").join(first.where("text != ''"), "doc_id").count() == 0
