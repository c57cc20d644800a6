import hashlib
import heapq
import os
import re

import pytest
import tiktoken

from corpus import SCHEMA, odd_rows, text
from estimark.llm import byte_bpe
from estimark.llm.mixing import apportion, mix_sources, mixed_documents, source_targets


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_ids_equal_the_tokenizer_and_decode_to_the_text(spark, rank_file):
    extra = ["it's  \n\n x\t", "I'LL we'll 123456 ½ Ⅷ", "<|endoftext|>", "\x1c\x1d \x85  ᠎.", "é ñ" * 40]
    rows = odd_rows() + [(200 + i, t, None, None, None) for i, t in enumerate(extra)]
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file),
                                  special_tokens={})
    encoded = byte_bpe.encode(spark.createDataFrame(rows, SCHEMA).repartition(3), rank_file)
    found = byte_bpe.decode(encoded, rank_file).collect()
    assert sorted((r["doc_id"], r["ids"]) for r in found) == sorted(
        (i, reference.encode_ordinary(t or "")) for i, t, *_ in rows)
    assert sorted((r["doc_id"], bytes(r["data"])) for r in found) == sorted((i, (t or "").encode()) for i, t, *_ in rows)
    assert byte_bpe.encode(spark.createDataFrame([], SCHEMA), rank_file).count() == 0


def test_apportion_gives_every_seat_to_the_highest_quotient():
    for weights in ([5, 2, 1], [1, 1, 1], [1000, 1, 0], [3.5, 3.5, 90, 0.1]):
        for seats in (0, 1, 7, 100):
            held = [0] * len(weights)
            for _ in range(seats):
                held[max(range(len(weights)), key=lambda i: (weights[i] / (2 * held[i] + 1), -i))] += 1
            assert apportion(weights, seats) == held


def test_targets_share_all_words_and_stop_at_three_times_the_source():
    assert source_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert source_targets([10, 1000, 1000], [5, 2, 1]) == [30, 1980 * 2 / 3, 660]
    assert source_targets([0, 0], [5, 2]) == [0, 0]


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, text(i, 20 + i % 50), ["a", "b", "c", None][0 if i % 3 else i % 4], None, None) for i in range(1500)]
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA)
    found = [r.asDict() for r in mix_sources(docs).collect()]
    again = [r.asDict() for r in mix_sources(docs.repartition(7)).collect()]
    key = lambda r: (r["doc_id"], r["size"], r["taken"])
    assert sorted(found, key=key) == sorted(again, key=key)
    assert sorted((r["doc_id"], r["size"]) for r in found) == sorted(
        (i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, *_ in rows + odd_rows())
    taken = {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["taken"]
    for (_, target), n in taken.items():
        assert abs(n - target) <= 0.02 * target + 64
    assert abs(sum(t for _, t in taken) - sum(r["size"] for r in found)) < 1
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0
