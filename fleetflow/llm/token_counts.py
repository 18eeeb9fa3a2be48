"""Token counts of texts by byte-pair merging, without producing token ids.

A text is first cut where no merge can reach: after the last letter of a word
and before the marks that start one. Each distinct unit is merged once, with a
heap of candidate pairs over a linked list of symbols, and its count is kept
for the next time it occurs.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"
CACHED_UNITS = 1_000_000
# Word-start marks, then characters other than letters, then letters.
UNIT = re.compile(f"{MARK}*(?:[^\\w{MARK}]|[\\d_²³¹])*[^\\W\\d_²³¹]*")


class MergeCounter:
    """Counts the tokens that a byte-pair model of the sentencepiece library gives."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=model_file)
        ordinary = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        # Merges run from the highest score to the lowest; a rank is the negated score.
        self._rank = {model.id_to_piece(i): -model.get_score(i) for i in ordinary}
        if any(len(UNIT.match(piece)[0]) < len(piece) for piece in self._rank):
            raise ValueError("the model has pieces that run across the end of a word")
        self._characters = {piece for piece in self._rank if len(piece) == 1}
        self._counts: dict[str, int] = {"": 0}

    def _extra(self, character: str) -> int:
        """Tokens beyond one that a lone character takes."""
        return 0 if character in self._characters else len(character.encode("utf-8")) - 1

    def merged(self, piece: str) -> int:
        """Symbols left after all merges; a character that the model lacks is its bytes."""
        rank = self._rank
        n = len(piece)
        known = self._characters.issuperset(piece)
        left = n if known else n + sum(self._extra(c) for c in piece)
        end = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two symbols has changed since
            if not known:
                left -= sum(self._extra(piece[a]) for a, b in ((i, middle), (middle, stop)) if b - a == 1)
            left -= 1
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (j := before[i]) >= 0 and (r := rank.get(piece[j:stop])) is not None:
                heapq.heappush(heap, (r, j, stop))
        return left

    def count(self, text: str | None) -> int:
        """Tokens of a text, special strings in it read as ordinary text; null counts as empty."""
        if not text:
            return 0
        units = UNIT.findall(self._model.normalize(text))
        counts = self._counts
        try:
            return sum(map(counts.__getitem__, units))
        except KeyError:
            pass
        if len(counts) > CACHED_UNITS:
            counts.clear()
            counts[""] = 0
        total = 0
        for unit in units:
            n = counts.get(unit)
            if n is None:
                n = self.merged(unit)
                if len(unit) < 64:
                    counts[unit] = n
            total += n
        return total


_counters: dict[str, MergeCounter] = {}


def counter(model_file: str) -> MergeCounter:
    """The process's counter for a model, so that units seen in earlier tasks stay known."""
    if model_file not in _counters:
        _counters[model_file] = MergeCounter(model_file)
    return _counters[model_file]


def model_path(model_file: str | None = None) -> str:
    """``model_file``, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(documents: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    Tokens are counted with the model in ``model_path``. Null and empty texts have 0 tokens; repeated ids keep
    their own rows; other columns are ignored.
    """
    path = model_path(model_file)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).count
        for batch in rows:
            texts = batch.column(1).to_pylist()
            tokens = [count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
