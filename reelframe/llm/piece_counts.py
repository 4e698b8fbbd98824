"""Token counts of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces that end at each
character. A Viterbi pass keeps, for each place, only the best score and the
number of pieces on the way there. Of equally good ways the one with the longer
last piece wins, as in unigram tokenizers. Pieces never run over a blank, so
each different word is counted once and then looked up.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands before every word
PENALTY = 10.0  # an unknown character scores this much less than the worst piece


class PieceCounter(dict):
    """Number of pieces of each word under a unigram vocabulary of (piece, score).

    Neighbouring characters without a piece make one unknown token, or as many
    tokens as they have bytes if the vocabulary falls back to bytes.
    """

    KEPT = 500_000

    def __init__(self, vocabulary: Sequence[tuple[str, float]], bytes_for_unknown: bool = True):
        super().__init__()
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        self.single = set()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
            if len(piece) == 1:
                self.single.add(piece)
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - PENALTY
        self.bytes_for_unknown = bytes_for_unknown

    def __missing__(self, word: str) -> int:
        if len(self) > self.KEPT:
            self.clear()
        self[word] = count = self.count(MARK + word)
        return count

    def count(self, text: str) -> int:
        size = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, (length, score) in self.pieces.iter(text):
            ending[last + 1].append((length, score))
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            top = None
            for length, score in sorted(ending[end], reverse=True):
                total = best[end - length] + score
                if top is None or total > top:
                    top, count[end] = total, count[end - length] + 1
            char = text[end - 1]
            if char not in self.single:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, unknown[end] = total, True
                    more = len(char.encode()) if self.bytes_for_unknown else not unknown[end - 1]
                    count[end] = count[end - 1] + more
            best[end] = top
        return count[size]

    def text(self, text: str) -> int:
        return sum(map(self.__getitem__, text.split()))


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        (model.id_to_piece(k), model.get_score(k))
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
    ]


@functools.cache
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = piece_counter(path)
        for batch in batches:
            counts = [words.text(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return count


def token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Number of tokens of every text under a unigram vocabulary: doc_id, n_tokens.

    Words are what stands between blanks. ``model`` is the path of a
    sentencepiece file whose pieces and scores are used, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names; executors open
    it at the same path. ``docs`` has doc_id and text; each row gives one row,
    also if its id is null or repeats. A null or empty text has no tokens.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count(path), "doc_id long, n_tokens long")
