import random

from corpus_pipeline import decontamination_stage, near_duplicate_stage
from tests.llm.texts import sentence


def test_rows_are_removed_one_by_one_whatever_their_ids(spark, scratch):
    rng = random.Random(13)
    item, copied, *others = [sentence(rng, 40) for _ in range(5)]
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, item), (None, others[0]), (1, item), (1, others[1]), (None, copied), (7, copied), (5, copied), (5, others[2]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    key = lambda row: (row[0] or 0, row[1] or "")
    kept = lambda stage: sorted(map(tuple, stage(spark, docs, scratch).collect()), key=key)
    assert kept(decontamination_stage) == sorted((r for r in rows if r[1] != item), key=key)
    assert kept(near_duplicate_stage) == sorted((r for r in rows if r not in [(None, item), (None, copied), (7, copied)]), key=key)
