"""The best results of many queries, kept while a task reads its rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a row without an id; it comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def ids_of(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy()


class Best:
    """The ``k`` highest scores of each query so far; equal scores go to the smaller id.

    ``least[q]`` is the score below which a row can't be among them any more.
    """

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()
        self.query, self.score, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(query):
            return
        query, score, ids = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[order[full]])
        kept = place < self.k
        self.query, self.score, self.ids = query[kept], score[order[kept]], ids[order[kept]]

    def batch(self, names: pa.Array, columns: list[str]) -> pa.RecordBatch:
        """All that is kept: the query's name, the row's id and its score."""
        ids = pa.array(self.ids, mask=self.ids == NO_ID)
        return pa.RecordBatch.from_arrays([names.take(pa.array(self.query)), ids, pa.array(self.score)], columns)


def ranked(found: DataFrame, query: str, row: str, k: int) -> DataFrame:
    """The ``k`` best of what the tasks found for each query, with ``rank`` from 1."""
    order = F.row_number().over(Window.partitionBy(query).orderBy(F.desc("score"), F.asc_nulls_last(row)))
    return found.withColumn("rank", order).filter(F.col("rank") <= k).select(query, "rank", row, "score")
