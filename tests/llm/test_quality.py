import os

import numpy as np

from trafficlens.llm import quality


def test_model_finds_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, len(quality.FEATURES)))
    labels = ((rows[:, 2] > 0.5) ^ (rows[:, 7] > 0.5)).astype(float)
    model = quality.AdditiveModel.fit(rows[:3000], labels[:3000])
    assert (2, 7) in model.pairs
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    print(len(rows), (good.predicted == 1).mean(), (bad.predicted == 0).mean(), bad[bad.predicted == 1].doc_id.tolist()[:20])
    assert (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.9


def test_odd_rows(spark):
    texts = [None, "", " \n", "word", "!!! " * 9, "long " * 90000]
    df = spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)], "doc_id long, text string, Score string, quality int")
    labels = df.select("doc_id", (df.doc_id % 2).alias("quality")).union(spark.sql("select null, 1")).union(spark.sql("select 3L, null"))
    for known in (labels, labels.limit(0)):
        rows = quality.score(df, quality.train(df, known), name="score").collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows) and len({r.score for r in rows[:3]}) == 1
    assert quality.score(df.limit(0), quality.train(df, labels)).count() == 0
