"""All stages of the corpus pipeline, one after the other."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from folio.sources.tables import read_table


def test_every_stage_takes_effect_and_clean_documents_are_packed_whole(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    kept, texts = [docs], [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], sf001).persist())
        texts.append(kept[-1].count())
        assert kept[-1].schema == docs.schema
    packed = corpus_pipeline.run(spark, sf001).collect()
    final = {r.doc_id for r in kept[-1].select("doc_id").collect()}
    assert {r.doc_id for r in packed} == final
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    good = read_table(spark, sf001, "labels").where("quality = 1").select("doc_id")
    lost = good.join(kept[2].select("doc_id"), "doc_id", "left_anti").count()
    assert texts == sorted(texts, reverse=True) and texts[2] < texts[1] and texts[3] < texts[2]
    assert lost < 0.05 * good.count(), (lost, good.count(), texts)
    changed = kept[4].alias("a").join(kept[3].alias("b"), "doc_id").where(F.col("a.text") != F.col("b.text")).count()
    assert changed + texts[3] - texts[4] > 0
