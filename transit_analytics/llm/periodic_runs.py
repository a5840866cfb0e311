"""Stretches of text that repeat themselves word by word, as loops of generated or broken text do.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least three periods and ``LEAST_WORDS`` words long and that neither
neighbouring word continues.

Periods are dealt with by octave.  For each octave a text is cut into
overlapping tiles around boundaries that stand so close that every run of the
octave crosses one with a period to spare.  Z-functions to both sides of the
boundary tell how far each period reaches in the tile.  Tiles are solved on
their own wherever Spark deals them, and what belongs to one run is stitched
together by text and period.  Texts and tiles that repeat no stretch of
``GRAM`` words give no tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_analytics.functions.frames import cut_lineage

LEAST_WORDS = 24
REPEATS = 3
GRAM = 8
FIRST_STEP = 16  # boundaries of the first octave, periods 1 to 15; each next octave doubles both


def grams(codes: np.ndarray) -> np.ndarray:
    """A number for each stretch of ``GRAM`` words, equal for equal stretches and almost never else."""
    x = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    n = len(x) - GRAM + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(GRAM if n > 0 else 0):
        out = out * np.uint64(0xBF58476D1CE4E5B9) + x[k : k + n]
    return out


def tiles(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(step, boundary, first word) of the tiles that may hold a part of a run; a tile ends two steps behind its boundary."""
    marks = grams(codes)
    if len(codes) < LEAST_WORDS or len(np.unique(marks)) == len(marks):
        return
    n, step = len(codes), FIRST_STEP
    while step // 2 * REPEATS <= n or step == FIRST_STEP:
        periods = np.arange(1 if step == FIRST_STEP else step // 2, step)
        # Half a step of equal words, and so GRAM of them, lies on one side of the boundary.
        padded = np.r_[np.arange(GRAM, dtype=np.uint64), marks, np.arange(2 * step + GRAM, dtype=np.uint64) << np.uint64(40)]
        for at in range(0, n, step * max(1, 65536 // step)):
            bounds = np.arange(at, min(at + step * max(1, 65536 // step), n), step)
            apart = bounds[:, None] + periods
            right = padded[bounds + GRAM][:, None] == padded[apart + GRAM]
            left = padded[bounds][:, None] == padded[apart]
            for b in bounds[(right | left).any(axis=1)].tolist():
                yield step, b, max(0, b - step)
        step *= 2


def z_function(s: list[int]) -> list[int]:
    """For each place the length of the longest stretch from there that the whole list begins with."""
    z, left, right = [0] * len(s), 0, 0
    z[0] = n = len(s)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve(words: list[int], boundary: int, step: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the stretches around the boundary whose smallest period belongs to the step's octave."""
    before, after = words[:boundary][::-1], words[boundary:]
    most = min(step, len(after))
    ahead = np.array(z_function(after))[:most]
    # Reversed, what ends at the boundary is compared with what ends a period behind it.
    back = np.array(z_function([*before, -1, *words[: boundary + most][::-1]]))[len(before) + 1 :][:most][::-1]
    period = np.arange(1, most)
    start, end = boundary - back[: most - 1], boundary + period + ahead[1:]
    found = np.flatnonzero(end - start - period >= step)
    out = []
    while len(found):  # a period within a longer stretch of a smaller one is a multiple of that
        k = found[0]
        if step == FIRST_STEP or period[k] >= step // 2:
            out.append((int(start[k]), int(end[k]), int(period[k])))
        found = found[(start[found] < start[k]) | (end[found] > end[k])]
    return out


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All runs of all texts: the key, ``print`` (a hash of the text), ``start`` (from 0), ``length`` and ``period``, in words.

    Words are what stands between ASCII white space.  Null and empty texts have
    no runs.  Rows that repeat key and text have their runs once.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, value in enumerate(batch.column(2)):
                split = (value.as_py() or b"").split()
                numbers = dict(zip(dict.fromkeys(split), count()))
                if len(split) < LEAST_WORDS or len(numbers) == len(split):
                    continue
                codes = np.fromiter(map(numbers.__getitem__, split), np.int32, len(split))
                rows += [(row, step, b - first, first, codes[first : b + 2 * step].tobytes()) for step, b, first in tiles(codes)]
                if sum(len(r[4]) for r in rows[-1000:]) > 1 << 24:
                    yield out(batch, rows)
                    rows = []
            yield out(batch, rows)

    def out(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, step, boundary, first, words = zip(*rows, strict=True) if rows else [()] * 5
        kept = batch.select([0, 1]).take(pa.array(row, pa.int64()))
        return pa.RecordBatch.from_arrays([*kept.columns, pa.array(step, pa.int64()), pa.array(boundary, pa.int64()),
                                           pa.array(first, pa.int64()), pa.array(words, pa.binary())],
                                          ["key", "print", "step", "boundary", "first", "words"])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, end, period = [], [], [], []
            steps, bounds, firsts = (batch.column(k).to_pylist() for k in (2, 3, 4))
            for k, words in enumerate(batch.column(5)):
                for s, e, q in solve(np.frombuffer(words.as_py(), np.int32).tolist(), bounds[k], steps[k]):
                    row.append(k)
                    start.append(firsts[k] + s)
                    end.append(firsts[k] + e)
                    period.append(q)
            kept = batch.select([0, 1]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(x, pa.int64()) for x in (start, end, period))],
                                             ["key", "print", "start", "end", "period"])

    cut_up = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.col(text).cast("string").cast("binary").alias("text")).mapInArrow(
        cut, f"key {kind}, print long, step long, boundary long, first long, words binary")
    # Long texts have many tiles: these go where there is room.
    parts = cut_up.repartition("key", "print", "step", "first").mapInArrow(
        solved, f"key {kind}, print long, start long, end long, period long").distinct()
    order = Window.partitionBy("key", "print", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Parts of one run overlap by a period or more, parts of different runs by less.
    numbered = parts.withColumn("new", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")).withColumn(
        "run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = numbered.groupBy("key", "print", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    return runs.where((length >= LEAST_WORDS) & (length >= REPEATS * F.col("period"))).select(
        F.col("key").alias(key), "print", "start", length.alias("length"), "period")


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Reduce every run to its first period.

    Returns, per row, the key, ``runs`` (start, length and period of each, by
    start and period) and ``collapsed``, the text's remaining words joined by
    single blanks.  Null and empty texts have no runs and collapse to an empty
    text.  Repeated rows and null keys are kept as they come; other columns are
    not read.
    """
    found = cut_lineage(periodic_runs(docs, key, text)).groupBy(F.col(key).alias("own"), F.col("print").alias("own_print")).agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))

    @F.pandas_udf("string")
    def collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for value, own in zip(texts, runs, strict=True):
            words = (value or b"").split()
            if own is not None and len(own):
                kept = np.ones(len(words), bool)
                for r in own:
                    kept[r["start"] + r["period"] : r["start"] + r["length"]] = False
                words = [words[k] for k in np.flatnonzero(kept)]
            out.append(b" ".join(words).decode())
        return pd.Series(out, index=texts.index, dtype=object)

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.col(text).cast("string").cast("binary").alias("text"))
    both = rows.join(found, F.col("key").eqNullSafe(F.col("own")) & (F.col("print") == F.col("own_print")), "left")
    ordered = F.transform(F.coalesce("runs", F.array()), lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return both.select(F.col("key").alias(key), ordered.alias("runs"), collapsed("text", "runs").alias("collapsed"))
