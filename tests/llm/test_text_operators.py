"""Each operator on small tables against a plain version, a library, or a round trip."""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetflow.llm import (
    chat_windows,
    contamination,
    fingerprints,
    mixing,
    near_duplicates,
    quality,
    star_links,
    token_counts,
    token_store,
    toxicity,
)
from fleetflow.llm.tables import stored

DOCUMENTS = "doc_id long, text string, source string, hash string, bucket string"
WORDS = [f"w{i}" for i in range(400)]


def passage(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made-up texts: nulls, blanks, one long word, special strings, ties and close copies.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d",
    "A b  C d",
    "x" * 3000,
    "<s> </s> <|endoftext|> <0x0A>▁",
    passage(1, 200),
    passage(1, 200) + " tail",
    passage(2, 60) + "\n" + passage(3, 60),
    passage(4, 60) + "\n" + passage(3, 60),
    "日本語 é é, it's 12!",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "h", "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    """Least member of each group of similar texts, by comparing all pairs."""
    group = list(range(len(texts)))
    sets = [shingles(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(documents, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert [found[i].component_id for i in range(len(TEXTS))] == plain_groups(TEXTS)
    assert [found[i].n_shingles for i in range(len(TEXTS))] == [len(shingles(t)) for t in TEXTS]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_leftovers_are_compared_by_their_rarest_shingles(spark, monkeypatch):
    monkeypatch.setattr(star_links, "FEW", 1)
    shared = passage(9, 60)
    texts = [f"{shared} {passage(100 + i // 2, 12 + 3 * (i % 5))} z{i % 2}" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert [found[i] for i in range(40)] == plain_groups(texts)


def test_token_counts_match_the_library(documents, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=token_counts.model_path())
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents).collect()}
    assert found == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(empty).count() == 0


def test_token_store_gives_back_the_library_ids(documents, empty, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r for r in token_store.token_extents(documents, f"{scratch}/store").collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_store.token_extents(empty, f"{scratch}/empty").count() == 0


def test_fingerprints_find_a_shared_passage_anywhere(spark, documents):
    shared = passage(5, fingerprints.GRAM_WORDS + fingerprints.WINDOW - 1)
    rows = [(0, f"{passage(6, 50)} {shared}"), (1, f"{shared} {passage(7, 80)}")]
    a, b = (set(r.hashes) for r in fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert a & b
    found = {r.doc_id: r for r in fingerprints.fingerprints(documents).collect()}
    assert found[0].fingerprint == found[1].fingerprint == found[2].fingerprint == ""
    assert found[4].fingerprint == found[5].fingerprint != ""


def test_contamination_marks_benchmark_words(spark, documents, empty):
    items = [(1, passage(2, 60)), (1, passage(2, 60)), (2, "a b c d"), (3, None), (None, "one"), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contamination(documents, benchmark).collect()}
    assert (found[10].n_words, found[10].n_hit, found[10].n_items, found[10].contaminated) == (120, 60, 1, True)
    assert found[5].n_hit == 4 and found[3].n_hit == 0 and not found[0].contaminated
    hit = contamination.benchmark_hits(documents, benchmark).filter("doc_id = 5").first()
    assert hit.text[hit.hits[0].start : hit.hits[0].stop] == "A b  C d"
    assert contamination.contamination(empty, benchmark).count() == 0
    assert contamination.contamination(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_mixing_meets_its_targets(spark, empty):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.expr("case when id % 3 = 0 then null when id % 10 < 9 then 'a' else 'b' end").alias("source"),
        F.expr("array_join(array_repeat('w', cast(id % 50 as int)), ' ')").alias("text"),
    )
    mixed = mixing.mixed_sizes(rows)
    by_source = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.expr("taken - 2 * size")).alias("over"))
    total = 0
    for r in by_source.collect():
        assert abs(r.taken - r.target) <= 50 and r.over <= 0 and r.target <= 2 * r.source_size
        total += r.target
    assert total == pytest.approx(1.5 * mixed.agg(F.sum("size")).first()[0])
    assert mixing.mixed_sizes(empty).count() == 0
    assert mixing.mixed_documents(rows).columns == rows.columns


def test_classifiers_on_held_out_documents(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    for judge, name, least in ((toxicity.toxicity, "toxic", 0.97), (quality.quality, "quality", 0.97)):
        rows = judge(documents, labels).filter("held_out").join(labels, "doc_id").select("predicted", name).collect()
        assert len(rows) > 500 and sum(a == b for a, b in rows) / len(rows) >= least
        assert judge(documents.limit(0), labels).count() == 0
        assert judge(documents.limit(5), labels.limit(0)).count() == 5


def test_chat_windows_learn_each_answer_once(spark):
    turns = [(5, i, "system" if i == 0 else ("user", "assistant")[i % 2 == 0], f"<|end|> <\\| {passage(i, 150)}") for i in range(41)]
    turns += [(6, None, None, None), (6, 1, "assistant", ""), (6, 1, "assistant", "")]
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = sorted(windows.filter("conv_id = 5").collect(), key=lambda w: w.window)
    assert len(rows) > 2 and all(w.n_tokens <= chat_windows.BUDGET for w in rows)
    read = [chat_windows.read_window(w.text, w.repeated, [x.asDict() for x in w.loss]) for w in rows]
    assert [t for new, _ in read for t in new] == [(role, text) for _, _, role, text in turns[:41]]
    assert [t for _, learnt in read for t in learnt] == [text for _, _, role, text in turns[:41] if role == "assistant"]
    assert windows.filter("conv_id = 6").count() == 1


def test_windows_of_short_turns_keep_the_budget_as_written(spark):
    # Made-up turns.
    turns = [(1, i, ("user", "assistant")[i % 2], ("fine <|end|>", "and you? ", "")[i % 3]) for i in range(900)]
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    count = token_counts.counter(token_counts.model_path()).count
    assert len(windows) > 2
    assert all(w.n_tokens == count(w.text) <= chat_windows.BUDGET for w in windows)


def test_corpus_stages_keep_rows_without_id_and_one_of_repeated_rows(spark, scratch):
    rows = [(None, passage(1, 50), "a"), (None, None, None), (1, passage(2, 50), "a"), (1, passage(2, 50), "a")]
    rows += [(2, passage(2, 50), "a"), (3, None, "a"), (4, passage(3, 50), None), (None, passage(4, 50), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage(3, 50))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch), "stage")
        left.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: i or 0))
    none = [None] * 3
    assert left[:3] == [[*none, 1, 1, 2, 3, 4], [*none, 1, 3, 4], [*none, 1, 3]]
    assert left[3] == left[4] and set(left[3]) <= {None, 1, 3}
