"""Small dense linear algebra run on Arrow batches inside tasks.

The work for each row is bounded: a 10x10 solve, or one block of sessions scored
against one block of movies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scores are computed for this many sessions and movies at a time, starting with few movies to find the first bars.
SESSIONS_AT_ONCE = 256
MOVIES_AT_ONCE = 2048
FIRST_MOVIES = 64


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def solve_regularised(gram: pd.Series, rhs: pd.Series, n: pd.Series, reg: pd.Series) -> pd.Series:
    """Solve (G + reg * n * I) x = b for every row; G is a flattened square matrix."""
    if len(gram) == 0:
        return pd.Series([], dtype=object)
    b = np.stack(rhs.to_numpy()).astype(np.float64)
    k = b.shape[1]
    g = np.stack(gram.to_numpy()).astype(np.float64).reshape(-1, k, k)
    g = g + (reg.to_numpy(dtype=np.float64) * n.to_numpy(dtype=np.float64))[:, None, None] * np.eye(k)
    x = np.linalg.solve(g, b[:, :, None])[:, :, 0]
    return pd.Series(list(x))


class BestScores:
    """The highest scores of one block of sessions over the movies seen so far.

    A session's bar is its lowest score that still counts. Only scores that reach it are
    looked at, so most of a matrix product is passed over in one comparison, and memory
    follows what is kept, not the number of movies.

    A score is at most the product of both vectors' lengths. Movies with long vectors therefore
    come first, and a session skips the rest of a block once these are too short to reach its
    bar. The more movies there are, the higher the bars and the smaller the share that is scored.
    """

    def __init__(self, vectors: np.ndarray, keeps: np.ndarray):
        self.vectors, self.keeps = vectors, keeps
        self.lengths = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)  # a little more, for rounding
        self.bars = np.full(len(keeps), -np.inf)
        self.slots, self.movies, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.width = FIRST_MOVIES

    def add(self, movies: np.ndarray, vectors: np.ndarray) -> None:
        """Score more movies against the block. NaN scores never reach a bar."""
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths)
        movies, vectors, lengths = movies[order], vectors[order], lengths[order]
        at = 0
        while at < len(movies):
            within = np.flatnonzero(self.lengths * lengths[at] >= self.bars)
            if not len(within):
                break
            ids, columns = movies[at : at + self.width], vectors[at : at + self.width].T
            found = [(self.slots, self.movies, self.scores)]
            for low in range(0, len(within), SESSIONS_AT_ONCE):
                some = within[low : low + SESSIONS_AT_ONCE]
                scores = self.vectors[some] @ columns
                near = np.flatnonzero(scores >= self.bars[some, None])
                if len(near):
                    found.append((some[near // len(ids)], ids[near % len(ids)], scores.ravel()[near]))
            self.slots, self.movies, self.scores = (np.concatenate(parts) for parts in zip(*found))
            if len(self.slots) > 2 * self.keeps.sum():
                self.settle()
            at, self.width = at + len(ids), min(2 * self.width, MOVIES_AT_ONCE)

    def settle(self) -> None:
        """Drop what is no longer among the best, ties by ascending movie id, and raise the bars."""
        order = np.lexsort((self.movies, -self.scores, self.slots))
        slots = self.slots[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        kept = place < self.keeps[slots]
        last = place == self.keeps[slots] - 1
        self.bars[slots[last]] = self.scores[order[last]]
        self.slots, self.movies, self.scores = slots[kept], self.movies[order[kept]], self.scores[order[kept]]


def best_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each session's best movies from rows that pair a session block with a movie block: sessionId, movieId, prediction.

    Movie blocks that follow on each other for one session block are merged here, so a
    session leaves with its best once, not once for every movie block.
    """
    current, best, names = None, None, None

    def result() -> pa.RecordBatch:
        best.settle()
        columns = [names.take(pa.array(best.slots)), pa.array(best.movies), pa.array(best.scores)]
        return pa.RecordBatch.from_arrays(columns, ["sessionId", "movieId", "prediction"])

    for batch in batches:
        values = lambda name, row: batch[name][row].values.to_numpy(zero_copy_only=False)
        for row, block in enumerate(batch["session_block"].to_pylist()):
            if block != current:
                if best:
                    yield result()
                keeps = values("keeps", row).astype(np.int64)
                best = BestScores(values("session_flat", row).astype(np.float64).reshape(len(keeps), -1), keeps)
                current, names = block, batch["session_ids"][row].values
            movies = values("movie_ids", row)
            best.add(movies, values("movie_flat", row).astype(np.float64).reshape(len(movies), -1))
    if best:
        yield result()
