"""Token counts under a unigram vocabulary, with one calculation per shared prefix.

A word's best segmentation is the one whose pieces have the largest summed log
probability.  The forward score of a prefix does not depend on what follows,
so the distinct words go into a trie: each node is scored once, from the nodes
above it, and also holds how many pieces its best segmentation has.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchgate.llm.tables import read_table

#: The mark that stands for the space before a word in the vocabulary.
MARK = "▁"
#: Nodes that a Python worker holds before it begins a new trie; counts stay the same.
NODES = 500_000
#: What a byte outside the vocabulary costs beyond the rarest piece.
UNKNOWN = 10.0


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary file's pieces; by Zipf's law, as the file ranks them without counts."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / (rank + 1) for rank in range(len(ids)))
    return {model.id_to_piece(i): -math.log((rank + 1) * total) for rank, i in enumerate(ids)}


class Trie:
    """Words by prefix, with each prefix's forward score and piece count."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN
        self.clear()

    def clear(self) -> None:
        self.child: dict[tuple[int, str], int] = {}
        self.best, self.pieces = [0.0], [0]
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces of a word's best segmentation; of equal ones, that with the longest last piece."""
        known = self.counts.get(word)
        if known is None:
            if len(self.best) > NODES:
                self.clear()
            known = self.counts[word] = self.pieces[self.insert(MARK + word)]
        return known

    def insert(self, text: str) -> int:
        path = [0]
        for end, letter in enumerate(text, 1):
            node = self.child.get((path[-1], letter))
            if node is None:
                node = self.child[path[-1], letter] = len(self.best)
                size = len(letter.encode("utf-8", "surrogatepass"))
                best, pieces = self.best[path[-1]] + size * self.unknown, self.pieces[path[-1]] + size
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    score = self.scores.get(text[start:end])
                    if score is not None and self.best[path[start]] + score >= best:
                        best, pieces = self.best[path[start]] + score, self.pieces[path[start]] + 1
                self.best.append(best)
                self.pieces.append(pieces)
            path.append(node)
        return path[-1]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is a piece vocabulary file.  A letter outside it counts as
    its UTF-8 bytes.  Null, empty and blank texts have no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(piece_scores(vocabulary))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(trie.count, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the piece vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
