"""Vector codes, the prefix trie and shards against plain versions.

Vectors, turns and texts here are made up for the tests.
"""

import math
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from fleetflow.llm.prefix_trie import Minimums, prefix_trie, turns
from fleetflow.llm.shards import balanced, read_shards, write_shards
from fleetflow.llm.vector_codes import compress

VECTORS = "vec_id long, embedding array<float>, label int"
TURNS = "conv_id long, turn long, role string, text string"
DOCUMENTS = "doc_id long, text string, shard string, slot double"


def plain_codes(vectors, parts, entries, rounds):
    v = np.array([[math.floor(1024 * x) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = v[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((v[:, :, None] - books[None]) ** 2).sum(-1)
        chosen = distance.argmin(-1)
        for p, e in product(range(parts), range(books.shape[1])):
            members = v[chosen[:, p] == e, p]
            if len(members) and not last:
                books[p, e] = members.sum(0) // len(members)
    return chosen, distance.min(-1).sum(1), books


@pytest.mark.parametrize("scale", [1, 3000])
def test_vector_codes_equal_a_plain_lloyd(spark, scale):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 8)) * scale).astype(np.float32)
    vectors[100:200] = vectors[100]  # a third of the rows are one vector
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    found, books = compress(spark.createDataFrame(rows[::-1], VECTORS), parts=2, entries=16, rounds=3)
    chosen, error, want = plain_codes(vectors.tolist(), 2, 16, 3)
    assert (books == want).all()
    got = {r.vec_id: (r.code, r.error) for r in found.collect()}
    assert got == {i: ("".join(f"{e:02x}" for e in c), x) for i, (c, x) in enumerate(zip(chosen, error, strict=True))}


def test_unusable_vectors_are_left_out_and_odd_ones_have_no_code(spark):
    good = [0.5, 0.25, -0.5, 0.0]
    rows = [(1, good, None), (1, good, 7), (None, good, 1), (2, None, 1), (3, [0.1, None, 0.1, 0.1], 1), (4, [math.nan] * 4, 1)]
    rows += [(5, [math.inf] * 4, 1), (6, [1e30] * 4, 1), (7, [0.5], 1), (8, [], 1)]
    found, _ = compress(spark.createDataFrame(rows, VECTORS))
    got = Counter((r.vec_id, r.code is None, r.error) for r in found.collect())
    assert got == Counter({(1, False, 0): 2, (None, False, 0): 1, (6, True, None): 1, (7, True, None): 1, (8, True, None): 1})
    found, books = compress(spark.createDataFrame([], VECTORS))
    assert found.count() == 0 and books.size == 0


def test_minimums_find_ends_and_least_values():
    values = np.array([9, 3, 5, 5, 0, 7, 7, 7, 2])
    table = Minimums(values)
    for at, least in product(range(len(values)), range(1, 9)):
        right, left = at, at
        while right + 1 < len(values) and values[right + 1] >= least:
            right += 1
        while left > 0 and values[left] >= least:
            left -= 1
        assert table.right(np.array([at]), np.array([least]))[0] == right
        assert table.left(np.array([at]), np.array([least]))[0] == left
        assert table.between(np.array([left]), np.array([right]))[0] == values[left : right + 1].min()


def plain_trie(talks):
    members, children = defaultdict(list), defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        words = len(node[-1][1].split()) if node else 0
        return (len(members[node]) - 1) * words + sum(map(saved, children[node]))

    def ends(node):
        return sha256(",".join(str(c) for c in sorted(talks) if talks[c] == node).encode()).hexdigest()

    return Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves(n), saved(n), ends(n))
        for n, m in list(members.items())
    )


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_prefix_trie_equals_a_plain_one(spark, block_rows):
    rng = np.random.default_rng(3)
    talks = {
        c: tuple((("user", "assistant")[d % 2], "word " * int(rng.integers(0, 3))) for d in range(rng.integers(1, 7))) for c in range(60)
    }
    talks |= {c: talks[0] for c in range(60, 90)}
    rows = [(c, d, *turn) for c, talk in talks.items() for d, turn in enumerate(talk)]
    given = turns(spark.createDataFrame(rows, TURNS))
    silent = spark.createDataFrame([(100, []), (101, None)], "conv_id long, turns array<struct<digest: string, words: long>>")
    talks |= {100: (), 101: ()}
    assert Counter(map(tuple, prefix_trie(given.union(silent), block_rows).collect())) == plain_trie(talks)


def test_turns_have_an_order_whatever_is_null(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "a"), (2, 0, "", "a"), (2, 1, "user", "a"), (2, 1, "user", "b")]
    rows += [(None, 1, "user", "x"), (3, 0, "usera", ""), (4, 0, "user", "a")]
    found = {r.conv_id: r.turns for r in turns(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[1] == found[2] and found[3] != found[4] and len(found) == 4
    assert prefix_trie(turns(spark.createDataFrame([], TURNS))).count() == 0


def test_differencing_beats_dealing_the_largest_first():
    assert sorted(Counter(balanced([8, 7, 6, 5, 4], 2)).values()) == [2, 3]
    sizes = [int(x) for x in np.random.default_rng(1).pareto(2.5, 500) * 1000 + 1]
    loads = Counter()
    for size, shard in zip(sizes, balanced(sizes, 4), strict=True):
        loads[shard] += size
    assert sum(loads.values()) == sum(sizes) and max(loads.values()) - min(loads.values()) <= 2
    assert balanced([], 4) == [] and len(set(balanced([5, 5, 5], 4))) == 3 and balanced([3, 4], 1) == [0, 0]


def test_shards_keep_every_row_and_equal_texts_together(spark, scratch):
    texts = ["same " * 50] * 100 + [f"text {i} " * (i % 17) for i in range(300)] + [None, "", "long " * 20_000]
    rows = [(None if i % 50 == 0 else i, t, "mine", float(i)) for i, t in enumerate(texts)] + [(7, texts[7], "mine", 7.0)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    write_shards(documents, f"{scratch}/shards", 4)
    found = read_shards(spark, f"{scratch}/shards", documents).collect()
    assert Counter(tuple(r.document) for r in found) == Counter(rows)
    shard_of, slots = {}, defaultdict(list)
    for r in found:
        assert shard_of.setdefault(r.document.text or "", r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    write_shards(documents.limit(0), f"{scratch}/none")
    assert read_shards(spark, f"{scratch}/none", documents).count() == 0
