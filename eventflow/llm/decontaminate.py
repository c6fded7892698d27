"""Benchmark passages found in documents, also where a few characters were changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.hashing import STEP
from eventflow.session import materialize

Q = 8  # characters of a gram
BLOCK = 4_000_000  # benchmark characters that are searched for in one pass over the documents
PIECE = 1_000_000  # characters of a document that are searched at a time
BITMAP = 22
NOTHING = np.uint32(0xFFFFFFFF)  # no code point


def letters(text: str | None) -> np.ndarray:
    """Code points, A-Z in lower case."""
    x = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    x[(x >= 65) & (x <= 90)] += 32
    return x


def grams(x: np.ndarray, width: int = Q) -> np.ndarray:
    n = max(len(x) - width + 1, 0)
    code = np.zeros(n, dtype=np.uint64)
    for i in range(width if n else 0):
        code = code * STEP + x[i:i + n]
    return code * STEP


def align(passage: np.ndarray, region: np.ndarray, band: int, most: int) -> tuple[int, int]:
    """Least edit distance of ``passage`` to a part of ``region``, and where that part ends.

    Only cells on the diagonals 0 to ``band`` are computed, and the part may begin on any of them.
    More than ``most`` edits give ``most + 1``.
    """
    steps = np.arange(band + 1)
    padded = np.concatenate([region.astype(np.int64), np.full(len(passage) + band + 1, -1)])
    row = np.zeros(band + 1, dtype=np.int64)
    for i, letter in enumerate(passage):
        best = row + (padded[i:i + band + 1] != letter)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > most:
            return most + 1, 0
    row[len(passage) + steps > len(region)] = most + 1
    at = int(row.argmin())
    return int(min(row[at], most + 1)), len(passage) + at


class PassageIndex:
    """Grams of benchmark passages, with the number of shared grams that an edit budget leaves."""

    def __init__(self, texts: list[str], percent: int):
        self.passages = [letters(t) for t in texts]
        sizes = np.array([len(p) for p in self.passages], dtype=np.int64)
        # as many edits as the budget allows while at least one gram is bound to survive
        self.edits = np.maximum(np.minimum(sizes * percent // 100, (sizes - Q) // Q), 0)
        self.need = sizes - Q + 1 - self.edits * Q
        self.reach = int((sizes + 3 * self.edits + 3).max(initial=0))
        codes = [grams(p) for p in self.passages]
        code = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(code, kind="stable")
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([*(np.arange(len(c)) for c in codes), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.codes, first = np.unique(code[order], return_index=True)
        self.first = np.append(first, len(code))
        self.listed = np.zeros(1 << BITMAP, dtype=bool)
        self.listed[self.codes >> np.uint64(64 - BITMAP)] = True
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for i, p in enumerate(self.passages):
            if 0 < len(p) < Q:
                self.short.setdefault(len(p), {}).setdefault(p.tobytes(), []).append(i)
        self.short_codes = {n: np.concatenate([grams(np.frombuffer(p, np.uint32), n) for p in listed]) for n, listed in self.short.items()}

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(passage, start, end, edits)`` for each occurrence, positions in code points."""
        x = letters(text)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for begin in range(0, max(len(x) - Q + 1, 0), PIECE):
            for item, start, end, edits in self._search_piece(x[begin:begin + PIECE + self.reach]):
                key = (item, begin + end)
                found[key] = min(found.get(key, (edits, begin + start)), (edits, begin + start))
        found.update(self._search_short(text or "", x))
        return self._apart([(item, start, end, edits) for (item, end), (edits, start) in found.items()])

    def _search_short(self, text: str, x: np.ndarray) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
        """Passages shorter than a gram, where they stand between characters that are no letters or digits."""
        for n, listed in self.short.items():
            for start in np.flatnonzero(np.isin(grams(x, n), self.short_codes[n])).tolist():
                if not (text[start - 1:start].isalnum() or text[start + n:start + n + 1].isalnum()):
                    for item in listed.get(x[start:start + n].tobytes(), []):
                        yield (item, start + n), (0, start)

    @staticmethod
    def _apart(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Of overlapping occurrences of one passage, the one with the fewest edits."""
        kept: list[tuple[int, int, int, int]] = []
        for new in sorted(found):
            if kept and kept[-1][0] == new[0] and new[1] < kept[-1][2]:
                kept[-1] = min(kept[-1], new, key=lambda f: (f[3], f[1]))
            else:
                kept.append(new)
        return kept

    def _search_piece(self, x: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        code = grams(x)
        at = np.flatnonzero(self.listed[code >> np.uint64(64 - BITMAP)])
        if not len(at) or not len(self.codes):
            return
        entry = np.minimum(np.searchsorted(self.codes, code[at]), len(self.codes) - 1)
        same = self.codes[entry] == code[at]
        at, entry = at[same], entry[same]
        times = self.first[entry + 1] - self.first[entry]
        listed = np.arange(times.sum()) + np.repeat(self.first[entry] - (np.cumsum(times) - times), times)
        item = self.item[listed]
        diagonal = np.repeat(at, times) - self.place[listed]
        # a match with few edits stays on few diagonals, so it lies in two neighbouring bands
        before = self.reach + 1  # more bands than lie before the text, so that those of two passages never touch
        span = len(x) + 2 * before
        bands, shared = np.unique(item * span + diagonal // (self.edits[item] + 1) + before, return_counts=True)
        both = shared + np.where(np.append(np.diff(bands) == 1, False), np.append(shared[1:], 0), 0)
        for i in np.flatnonzero(both >= self.need[bands // span]):
            item, band = int(bands[i] // span), int(bands[i] % span) - before
            passage, edits = self.passages[item], int(self.edits[item])
            low = band * (edits + 1) - edits
            across = 4 * edits + 2
            # a passage that lost its end at the start of the text ends on a diagonal before the text
            region = np.append(np.full(max(-low, 0), NOTHING), x[max(low, 0):max(low + len(passage) + across, 0)])
            if (same := region.tobytes().find(passage.tobytes())) >= 0 and same % 4 == 0:
                yield item, low + same // 4, low + same // 4 + len(passage), 0
                continue
            distance, end = align(passage, region, across, edits)
            if distance <= edits:
                length = nearest_length(passage[::-1], region[max(end - len(passage) - edits, 0):end][::-1])
                yield item, low + end - length, low + end, distance


def nearest_length(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the beginning of ``text`` with the least edit distance to the whole passage; the shortest of several."""
    steps = np.arange(len(text) + 1)
    row = steps.copy()
    for i, letter in enumerate(passage, 1):
        best = np.append(i, np.minimum(row[:-1] + (text != letter), row[1:] + 1))
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.argmin())


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
    passage_column: str = "text", percent: int = 10,
) -> DataFrame:
    """``docs`` with ``benchmark_hits``: an array of ``item``, ``start``, ``end`` and ``edits``.

    A hit is a whole benchmark passage that the text holds with at most ``percent`` % of its
    characters changed, left out or added; upper and lower case of A-Z are equal.  By the q-gram
    lemma such a region shares at least ``size - Q + 1 - edits * Q`` grams with the passage, on
    neighbouring diagonals; where that is reached, a banded alignment decides.  Passages under
    ``2 * Q`` characters allow no edit, and those under ``Q`` are found where no letter or digit stands
    next to them.  Null and blank passages are never found.  Null and empty texts have no hits; very long
    ones are searched whole, piece by piece.  ``item`` may be null or repeated, as in the benchmark.  A
    column of ``docs`` that is already named ``benchmark_hits`` is replaced.

    The benchmark is searched for in blocks of about ``BLOCK`` characters.  Where there are several, the
    documents are written after each, so that tasks hold one index of bounded size at a time.
    """
    passages = benchmark.select(F.col(item_column).alias("item"), F.col(passage_column).alias("passage"))
    passages = passages.where(F.col("passage").rlike("\\S"))
    kind = passages.schema["item"].dataType.simpleString()
    hits = f"array<struct<item: {kind}, start: int, end: int, edits: int>>"
    size = passages.agg(F.sum(F.char_length("passage"))).first()[0] or 0
    blocks = -(-size // BLOCK)
    found = docs.withColumn("benchmark_hits", F.array().cast(hits))
    for block in range(blocks):
        part = passages.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block).collect()
        if part:
            found = found.withColumn(
                "benchmark_hits", F.concat("benchmark_hits", _searcher(docs, part, percent, hits)(F.col(text_column)))
            )
            if blocks > 1:
                found = materialize(found, "benchmark-hits")
    return found


def _searcher(docs: DataFrame, part: list, percent: int, hits: str):
    items = [r["item"] for r in part]
    index = docs.sparkSession.sparkContext.broadcast(PassageIndex([r["passage"] for r in part], percent))

    @F.pandas_udf(hits)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"item": items[i], "start": s, "end": e, "edits": d} for i, s, e, d in index.value.search(t)] for t in texts
        ], dtype=object)

    return search.asNondeterministic()  # so that a filter on the hits doesn't search a second time
