"""Packing, token counts and shards."""

import os
import random
import tracemalloc
import zlib

import numpy as np
from tokenizers import Tokenizer

from feedlake.llm.lengths import context_limits, length_histogram
from feedlake.llm.packing import pack_documents, pack_lengths
from feedlake.llm.sharding import balanced_shards
from feedlake.llm.tokens import ByteTokens
from tests.llm.texts import corpus, documents

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_tokenizer():
    r = random.Random(2)
    texts = [t for _, t in corpus()] + ["".join(r.choice(" \n\ta1'.é\x1c漢") for _ in range(25)) for _ in range(1500)]
    texts += ["a <|endoftext|> b", "<|endoftext|><|endoftext|> ", "x<|endoftext|>\n\n y <|endoftext", " <|endoftext|>"]
    tokens = ByteTokens(FOLDER)
    assert [np.frombuffer(tokens.encode(t or ""), dtype="<u4").tolist() for t in texts] == plain_ids(texts)


def test_remembered_words_take_little_memory():
    tokens, texts = ByteTokens(FOLDER), [" ".join(f"w{k}" for k in range(n, n + 1000)) for n in range(0, 300_000, 1000)]
    tracemalloc.start()
    for text in [*texts, "a " + "long" * 1_000_000]:
        tokens.encode(text)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 25_000_000


def test_packing_is_an_exact_round_trip(spark):
    rows = corpus()
    packed = pack_documents(documents(spark, rows), capacity=256).toPandas()
    ids = dict(zip([i for i, _ in rows], plain_ids([t for _, t in rows])))
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        whole = np.array(ids.pop(doc_id) + [0], dtype="<u4")
        assert pieces["length"].sum() == len(whole) and (pieces["length"].iloc[1:] == 256).all()
        for p in pieces.itertuples():
            assert zlib.crc32(whole[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    assert not ids
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 256
    assert pack_documents(documents(spark, rows).limit(0)).count() == 0


def test_plans_hold_every_piece_and_few_gaps():
    r = random.Random(4)
    for _ in range(200):
        capacity = r.choice([7, 30, 100])
        counts = {r.randint(1, capacity): r.randint(1, 40) for _ in range(r.randint(1, 12))}
        placed = {}
        kinds = pack_lengths(counts, capacity)
        for sequences, content in kinds:
            assert sequences > 0 and sum(length * copies for length, copies in content) <= capacity
            for length, copies in content:
                placed[length] = placed.get(length, 0) + sequences * copies
        assert placed == counts
        bound = -(-sum(length * n for length, n in counts.items()) // capacity)
        large = sum(n for length, n in counts.items() if 2 * length > capacity)
        assert sum(k[0] for k in kinds) <= 1.5 * max(bound, large) + 1


def test_limits_answer_what_counting_gives(spark):
    rows = corpus()
    lengths = np.array([len(i) for i in plain_ids([t for _, t in rows])])
    for r in context_limits(length_histogram(documents(spark, rows))).collect():
        limit = r.context_limit
        assert (r.documents, r.longer, r.longer_tokens) == ((lengths == limit).sum(), (lengths > limit).sum(), lengths[lengths > limit].sum())
        assert (r.kept_tokens, r.total_tokens) == (np.minimum(lengths, limit).sum(), lengths.sum())
        assert abs(r.share_within - (lengths <= limit).mean()) < 1e-12


def test_shards_are_contiguous_and_even(spark):
    rows = [(i, t) for i, t in corpus() if t is None or len(t) < 3000]
    placed = balanced_shards(documents(spark, rows), shards=5).toPandas().sort_values("doc_id")
    sizes = {i: len((t or "").encode()) + 1 for i, t in rows}
    assert dict(zip(placed.doc_id, placed["size"])) == sizes and placed.shard.is_monotonic_increasing
    assert [zlib.crc32((t or "").encode()) for _, t in rows] == placed.text_crc32.tolist()
    by_shard = placed.groupby("shard")
    assert (abs(by_shard["size"].sum() - sum(sizes.values()) / 5) <= max(sizes.values())).all()
    assert all(g.tolist() == list(range(len(g))) for _, g in by_shard.slot)
    assert balanced_shards(documents(spark, rows).limit(0)).count() == 0
