"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Benchmark items and documents are reduced to lower-case words of letters and
digits. Every run of ``WINDOW_WORDS`` words of an item is a pattern; a shorter
item is one pattern. Each document is scanned once, and what is found is mapped
back to word numbers and to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import stored

WINDOW_WORDS = 13
# Characters of benchmark text per automaton; a longer benchmark is scanned for in several passes.
AUTOMATON_CHARS = 2_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

HITS = "array<struct<first: int, last: int, start: int, stop: int, item: string>>"
FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("n_words", pa.int64()),
        (
            "hits",
            pa.list_(
                pa.struct(
                    [(k, pa.int32()) for k in ("first", "last", "start", "stop")] + [("item", pa.string())]
                )
            ),
        ),
    ]
)


def _folded(text: str) -> str:
    """Letters A-Z in lower case and all else as it is, so that offsets stay."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def item_windows(items: list[tuple[str, str]]) -> dict[str, list[str]]:
    """Each pattern, its words between single blanks, and the items that hold it."""
    held = defaultdict(set)
    for item, text in items:
        words = WORD.findall(_folded(text))
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            held[f" {' '.join(words[i : i + WINDOW_WORDS])} "].add(item)
    return {pattern: sorted(ids) for pattern, ids in held.items()}


_automata: dict[str, ahocorasick.Automaton] = {}


def _automaton(windows: dict[str, list[str]], key: str) -> ahocorasick.Automaton:
    """The process's automaton for these windows; it is built once and replaces the last one."""
    if key not in _automata:
        _automata.clear()
        automaton = ahocorasick.Automaton()
        for pattern, ids in windows.items():
            automaton.add_word(pattern, (len(pattern), ids))
        automaton.make_automaton()
        _automata[key] = automaton
    return _automata[key]


def find_windows(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[dict]]:
    """How many words a text has, and each occurrence of a window in it."""
    folded = _folded(text)
    words = WORD.findall(folded)
    line = f" {' '.join(words)} "
    found = list(automaton.iter(line)) if words and len(automaton) else []
    if not found:
        return len(words), []
    blanks = np.flatnonzero(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4") == 32)
    spans = [m.span() for m in WORD.finditer(folded)]
    hits = []
    for end, (length, items) in found:
        first = int(np.searchsorted(blanks, end - length + 1))
        last = int(np.searchsorted(blanks, end)) - 1
        hits += [{"first": first, "last": last, "start": spans[first][0], "stop": spans[last][1], "item": i} for i in items]
    return len(words), hits


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, hits`` for every row of ``documents``.

    A hit names the words ``first`` to ``last`` and the characters ``start`` to
    ``stop`` (exclusive) of an occurrence, and the ``item`` it comes from. Null
    texts have no words. Benchmark rows without text or item_id are ignored;
    rows that share an item_id are one item.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna().distinct()
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS + 1
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"))
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
        windows = item_windows([tuple(r) for r in chosen.toLocalIterator()])
        key = sha256(repr(sorted(windows.items())).encode("utf-8", "surrogatepass")).hexdigest()

        def scan(batches: Iterator[pa.RecordBatch], windows=windows, key=key) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(windows, key)
            for batch in batches:
                counts, hits = [], []
                for text, before in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                    n, new = find_windows(text or "", automaton)
                    counts.append(n)
                    hits.append(before + new)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, FOUND.field("hits").type)],
                    schema=FOUND,
                )

        found = found.mapInArrow(scan, f"doc_id long, text string, n_words long, hits {HITS}")
        if parts > 1:
            found = stored(found, "benchmark-hits")
    return found


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``documents`` how much of it is benchmark text.

    ``n_hit`` counts the words that lie in any hit, ``items_sha256`` is the
    digest of the comma-joined, sorted item ids, and a document is
    ``contaminated`` when at least a twentieth of its words are hit.
    """
    found = benchmark_hits(documents, benchmark)
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    hit_words = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"]))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
