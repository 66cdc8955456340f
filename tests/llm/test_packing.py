"""Related documents share training windows when the corpus fills many shards."""

import random

import numpy as np

from vigil.llm import packing
from vigil.llm.tokens import tokenizer_spec


def test_related_documents_meet_across_shards(spark, monkeypatch):
    rng = random.Random(6)
    made = []
    for i in range(1200):
        words = [f"topic{i % 60}x{rng.randrange(12)}" for _ in range(30)] + [f"w{rng.randrange(300)}" for _ in range(30)]
        made.append((i, " ".join(rng.sample(words, 60))))
    monkeypatch.setattr(packing, "SHARD_TOKENS", sum(len(text) for _, text in made) // 3 // 60)
    table = spark.createDataFrame(made + [(None, None), (None, "")], "doc_id long, text string").repartition(4)
    got = packing.pack(table, tokenizer_spec(None, "byte_bpe_50k.json"), 1024, with_ids=False).collect()
    assert {row["doc_id"] for row in got} == {None, *range(1200)}
    windows = {}
    for row in got:
        if row["doc_id"] is not None:
            windows.setdefault(row["sequence_id"], []).append(row["doc_id"] % 60)
    pairs = [a == b for topics in windows.values() for a, b in zip(topics, topics[1:])]
    assert sum(pairs) > 0.5 * len(pairs)


def test_byte_encoder_gives_the_library_ids():
    from tokenizers import Tokenizer

    from vigil.llm.tokens import ByteEncoder, encoder

    spec = tokenizer_spec(None, "byte_bpe_50k.json")
    library, fast, rng = Tokenizer.from_str(spec), encoder(spec), random.Random(8)
    library.encode_special_tokens = True
    assert isinstance(fast, ByteEncoder) and not isinstance(encoder(tokenizer_spec(None, "word_bpe_49k.json")), ByteEncoder)
    signs = ["a", "B", "é", "ß", "中", "🙂", "e\u0301", " ", "  ", "\n", "\t", "\xa0", "\u2003", "'s", "'LL", "12", "½", "!", "...",
             "\x00", "\u200b", "<|endoftext|>", "word ", "Ünïcode "]
    texts = ["", " " * 3000, "x" * 50_000] + ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(fast.ids(text, 1), "<u4").tolist() == [*ids, 1]
