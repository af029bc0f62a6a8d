"""Exact interpolated quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive large inputs. Here one pass over all columns
brackets each quantile with ``percentile_approx``. Further passes count the
values below, at the ends of and inside each bracket, and narrow it until at
most ``SORTED_VALUES`` lie inside; only those are sorted. Ties at a bracket's
ends are counted, never collected. The result equals linear interpolation at
position q x (n - 1) over the sorted values (the usual "linear" /
``quantile_cont`` definition).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import nan_to_null

# Rank error of the sketches is one in this many values.
ACCURACY = 10_000
# At most about this many values are sorted for one quantile.
SORTED_VALUES = 10_000
# A bracket with more values inside is narrowed to a few of these equal shares.
SHARES = 200


@dataclass
class Bracket:
    """Two values with the wanted ranks between them, ends included, and about how many values lie inside."""

    low: float
    high: float
    inside: float

    @property
    def small(self) -> bool:
        return self.inside <= SORTED_VALUES


def quantiles(df: DataFrame, columns: list[str], qs: list[float], by: list[str] | None = None,
              extra: dict[str, Callable[[Column], Column]] | None = None, total: int | None = None) -> DataFrame:
    """Exact quantiles of each column's numbers (non-null, non-NaN) per ``by`` group.

    Returns (by..., column, q, n, value, extra...), without rows for columns
    that hold no number. ``extra`` maps names to further aggregates of a
    column, worked out in the first pass. Rows with a null ``by`` are left out.
    The brackets of all groups are kept on the driver, so ``by`` is for
    classes and types, not for ids. With ``total``, ``df`` holds the smallest of
    that many values, and the quantiles are those of all of them; one beyond
    the values held is given as the largest held.
    """
    by, extra = by or [], extra or {}
    values = df.select(*by, *[nan_to_null(F.col(c).cast("double")).alias(f"_v{j}") for j, c in enumerate(columns)])
    values = values.dropna(subset=by) if by else values
    margin = 2 / ACCURACY
    part = (total - 1) / max(values.count() - 1, 1) if total else 1.0
    probes = [min(max(q * part + side, 0.0), 1.0) for q in qs for side in (-margin, margin)]
    firsts = values.groupBy(*by).agg(*[
        F.struct(F.count(f"_v{j}").alias("n"), F.percentile_approx(f"_v{j}", probes, ACCURACY).alias("ends"),
                 *[make(F.col(f"_v{j}")).cast("double").alias(name) for name, make in extra.items()]).alias(f"_s{j}")
        for j in range(len(columns))]).collect()
    stats = {(tuple(row[:len(by)]), j): row[f"_s{j}"] for row in firsts for j in range(len(columns)) if row[f"_s{j}"].n}
    todo = {(group, j * len(qs) + i): Bracket(s.ends[2 * i], s.ends[2 * i + 1], s.n * 3 * margin)
            for (group, j), s in stats.items() for i in range(len(qs))}
    found = {}
    while todo:
        counted = _count(values, by, len(columns), len(qs), todo)
        for key, bracket in list(todo.items()):
            group, place = key
            n = stats[group, place // len(qs)].n
            answer = _resolve(bracket, counted[key], min(qs[place % len(qs)] * ((total or n) - 1), n - 1), n)
            if isinstance(answer, Bracket):
                todo[key] = answer
            else:
                found[key] = answer
                del todo[key]
    rows = [(*group, columns[j], float(q), s.n, found[group, j * len(qs) + i], *[s[name] for name in extra])
            for (group, j), s in stats.items() for i, q in enumerate(qs)]
    schema = T.StructType([*[df.schema[b] for b in by], T.StructField("column", T.StringType()),
                           T.StructField("q", T.DoubleType()), T.StructField("n", T.LongType()),
                           *[T.StructField(name, T.DoubleType()) for name in ["value", *extra]]])
    return df.sparkSession.createDataFrame(rows, schema)


def _with_brackets(values: DataFrame, brackets: DataFrame, by: list[str]) -> DataFrame:
    """Each value with its group's brackets, broadcast: a shuffle by class would bring most of the table into one task."""
    return values.join(F.broadcast(brackets), by)


def _count(values: DataFrame, by: list[str], columns: int, per_column: int, todo: dict) -> dict:
    """(values below, row of counts and values from the bracket) for each bracket."""
    places = range(columns * per_column)
    ends = T.StructType([T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType()),
                         T.StructField("small", T.BooleanType())])

    def ends_of(group: tuple) -> list:
        found = [todo.get((group, place)) for place in places]
        return [(b.low, b.high, b.small) if b else None for b in found]

    if by:
        schema = T.StructType([*[values.schema[b] for b in by], T.StructField("_b", T.ArrayType(ends))])
        groups = {group for group, _ in todo}
        bracketed = _with_brackets(values, values.sparkSession.createDataFrame([(*g, ends_of(g)) for g in groups], schema), by)
        brackets = [F.col("_b")[p] for p in places]
    else:
        bracketed = values
        brackets = [F.struct(*[F.lit(x) for x in b or (None, None, None)]).cast(ends) for b in ends_of(())]

    def value(place: int) -> Column:
        return F.col(f"_v{place // per_column}")

    below = {tuple(row[:len(by)]): row[len(by):] for row in bracketed.groupBy(*by).agg(*[
        F.count_if(value(p) < brackets[p].low).alias(f"_n{p}") for p in places]).collect()}
    # Most rows lie in no bracket; they go before any record is built.
    hits = [value(p).between(brackets[p].low, brackets[p].high) for p in places]
    near = bracketed.filter(reduce(or_, hits)).select(*by, F.inline(F.array_compact(F.array(*[
        F.when(hits[p], F.struct(F.lit(p).alias("place"), value(p).alias("v"), brackets[p].alias("b"))) for p in places]))))
    v, low, high = F.col("v"), F.col("b.low"), F.col("b.high")
    inside = (v > low) & (v < high)
    rows = near.groupBy(*by, "place").agg(
        F.count_if(v == low).alias("at_low"), F.count_if((v == high) & (high > low)).alias("at_high"),
        F.count_if(inside).alias("inside"),
        F.sort_array(F.collect_list(F.when(inside & F.col("b.small"), v))).alias("values"),
        F.percentile_approx(F.when(inside & ~F.col("b.small"), v), [i / SHARES for i in range(SHARES + 1)], ACCURACY)
         .alias("shares")).collect()
    counts = {(tuple(row[:len(by)]), row.place): row for row in rows}
    return {(group, place): (below[group][place], counts.get((group, place))) for group, place in todo}


def _resolve(bracket: Bracket, counted: tuple, position: float, n: int) -> float | Bracket:
    """The value at ``position`` of the sorted values, or a bracket that is closer to it."""
    below, row = counted
    first, last = math.floor(position), math.ceil(position)
    upto = below + (row.at_low + row.inside + row.at_high if row else 0)
    # A sketch may miss its rank: then everything on the side that was missed is searched.
    if first < below:
        return Bracket(-math.inf, bracket.high, float(upto))
    if last >= upto:
        return Bracket(bracket.low, math.inf, float(n - below))
    start = below + row.at_low

    def at(rank: int) -> float | None:
        if rank < start:
            return bracket.low
        if rank >= start + row.inside:
            return bracket.high
        return row["values"][rank - start] if row["values"] else None

    a, b = at(first), at(last)
    if a is not None and b is not None:
        return a if first == last else a + (position - first) * (b - a)
    left = math.floor((first - start) / row.inside * SHARES) - 1
    right = math.ceil((last - start) / row.inside * SHARES) + 1
    return Bracket(row.shares[left] if left >= 0 else bracket.low,
                   row.shares[right] if right <= SHARES else bracket.high,
                   row.inside * ((right - left) / SHARES + 2 / ACCURACY))
