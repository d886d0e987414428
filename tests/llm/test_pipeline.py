import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("scale", ["odd"])
def test_each_stage_keeps_what_it_should(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").where("quality is not null").collect()}
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert name == "tokens" or docs.columns == columns
    good = [labels[i] for i in kept[0] if i in labels]
    assert sum(good) > 0.97 * sum(labels.values()) and good.count(0) < 0.1 * list(labels.values()).count(0)
    assert len(kept[0]) > len(kept[1]) > len(kept[2]) == len(set(kept[2]))
    assert max(map(kept[3].count, kept[3])) <= 3 and sorted(kept[3]) == sorted(kept[4])
    assert all(r.exact for r in docs.select("exact").collect())
