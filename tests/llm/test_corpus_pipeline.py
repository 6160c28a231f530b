"""The stages work on what the one before kept, and keep clean documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice(["ta", "mi", "so", "re", "lun"]) for _ in range(3))
    text = lambda: "\n".join(" ".join(word() for _ in range(20)) for _ in range(6))
    docs = {i: text() for i in range(400)}
    # Made-up toxic word for the test.
    toxic = {i: docs[i].replace(" ta", " grublek ta", 8) for i in range(0, 400, 8)}
    docs |= toxic
    docs |= {1000: docs[1], 1001: docs[2].replace("\n", " "), 1002: docs[3] + "\n" + docs[5].split("\n")[0]}
    docs[1003] = docs[1001] + " more"
    # Two of 120 words differ, which leaves 106 of 126 shingles in common.
    near = docs[4].split()
    near[40] = near[80] = "remisore"
    docs[1004] = " ".join(near)
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    at, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, apply in corpus_pipeline.STAGES[:3]:
        out = apply(spark, at, str(tmp_path))
        assert out.columns == at.columns
        at = out.checkpoint()
        kept.append({r.doc_id for r in at.collect()})
    clean = set(range(400)) - set(toxic)
    assert kept[0] == clean | {1000, 1001, 1002, 1003, 1004}
    assert kept[1] == clean | {1001, 1003, 1004}
    # 1001 holds the lines of document 2 as one line, so only its words tell.
    assert kept[2] == clean
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(packed.columns) == {*at.columns, "n_tokens", "bucket_length", "batch_id"}
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= clean
