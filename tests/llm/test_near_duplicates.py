"""Removal of near duplicates whose ids are missing or repeat."""

import random

from vigil.llm.simhash import drop_near_duplicates


def test_only_linked_texts_are_dropped(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for _ in range(12)]
    rows = [(None, text) for text in texts[:6]] + [(7, text) for text in texts[6:10]] + [(1, texts[10]), (2, texts[11])]
    copies = [(None, texts[10].upper()), (9, texts[11].upper()), (None, texts[0].upper())]
    table = spark.createDataFrame(rows + copies, "doc_id long, text string")
    kept = [tuple(row) for row in drop_near_duplicates(table, 4, 4).collect()]
    assert len(kept) == len(rows) and {text.lower() for _, text in kept} == set(texts)
    assert set(rows[6:]) <= set(kept)
