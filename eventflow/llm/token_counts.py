"""Word-piece counts by greedy longest match, in one pass over the bytes of a word."""

from __future__ import annotations

import base64
import os
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 500_000  # words whose counts a task keeps before it starts anew


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file (base64 piece, blank, rank); by default a public 50k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceAutomaton:
    """A trie of the vocabulary with failure links.

    ``fail[v]`` is where matching goes on if no piece continues node ``v``, and ``popped[v]`` how many
    pieces that step completes.  So pieces are counted but never built, and no byte is read twice.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte: node
        ends, parents = {0: False}, [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(parents)
                    parents.append((node, byte))
                node = self.next[key]
            ends[node] = node > 0
        children: dict[int, list[int]] = {}
        for node, (parent, _) in enumerate(parents[1:], 1):
            children.setdefault(parent, []).append(node)
        self.fail, self.popped = [-1] * len(parents), [0] * len(parents)
        queue = deque(children.get(0, []))
        while queue:
            node = queue.popleft()
            queue.extend(children.get(node, []))
            if ends.get(node):
                self.fail[node], self.popped[node] = 0, 1
                continue
            parent, byte = parents[node]
            back, popped = self.fail[parent], self.popped[parent]
            while back >= 0 and back << 8 | byte not in self.next:
                popped += self.popped[back]
                back = self.fail[back]
            if back >= 0:
                self.fail[node], self.popped[node] = self.next[back << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of the greedy longest match; 1, the unknown piece, if the vocabulary can't spell the word."""
        node = found = 0
        for byte in word:
            while (ahead := self.next.get(node << 8 | byte)) is None:
                found += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = ahead
        while node > 0:
            found += self.popped[node]
            node = self.fail[node]
        return found if node == 0 else 1


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes], text_column: str = "text", lead: bytes = b" ") -> DataFrame:
    """``docs`` with ``n_tokens``: the pieces of all words between ASCII white space.

    ``lead`` is put before each word, as vocabularies that mark word starts expect.  Null and empty
    texts have no tokens; an input column named ``n_tokens`` is replaced.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocabulary))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}
        for texts in batches:
            out = []
            for text in texts:
                total = 0
                for word, times in Counter((text or "").encode().split()).items():
                    if (n := known.get(word)) is None:
                        n = automaton.value.count(lead + word)
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[word] = n
                    total += n * times
                out.append(total)
            yield pd.Series(out, dtype="int64")

    return docs.withColumn("n_tokens", tokens(F.col(text_column)))
