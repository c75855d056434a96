"""Keys and dependencies between columns that nobody declared.

Columns that nearly identify a row, and columns that nearly follow from others, tell which
quality checks are worth having.  ``find_dependencies`` looks through sets of columns from
small to large.  ``GroupCounter`` counts the groups of all sets of a size that are still in question,
and looks closer at the few dependencies that these counts leave open.  Most sets need no look at the data:

* a set that holds a smaller answer is no answer itself;
* a set has at least as many groups as any part of it, and at most the product of its parts;
* larger sets repeat less, so once less than half of the rows share a group, no larger set
  determines anything;
* rows that lack their group's usual value are at least as many as the groups that the
  dependent column adds.

Only counts per set of columns reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.store import shared_root
from tillwise.sources.tables import read_table

#: What a delivery states about a sale; the other staged columns come from the load.
STATED_COLUMNS = (
    "transaction_id", "date", "product_id", "category", "price", "quantity", "customer_id", "payment_method",
    "location", "total_spent", "discount",
)
FOUND = "kind string, determinant string, dependent string, tested_rows long, exceptions long"

#: About so many rows are counted together in the memory of a task.
PART_ROWS = 200_000
#: Rows are dealt by columns with so many values, except by values on more rows than this.
DEALING_VALUES = 200
FREQUENT_ROWS = 1_000_000

Columns = frozenset[str]


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, dtype=np.int64)


def _usual(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different groups, the rows of each, and how many of them have the group's most frequent value."""
    groups, place, rows = np.unique(group, return_inverse=True, return_counts=True)
    both = np.sort((place.astype(np.uint64) << np.uint64(32)) | value.astype(np.uint64))
    start = _runs(both)
    most = np.diff(np.append(start, len(both)))
    return groups, rows, np.maximum.reduceat(most, _runs(both[start] >> np.uint64(32))) if len(both) else most


class _Part:
    """Rows of one part: the number of each column's value within the part, and the values' hashes."""

    def __init__(self, row: dict) -> None:
        self.rows, self._row, self._hashes, self._frequent = row["rows"], row, {}, {}

    def numbers(self, column: str) -> np.ndarray:
        packed = self._row[f"{column} numbers"]
        return np.frombuffer(packed, dtype=f"u{len(packed) // self.rows}")

    def hashes(self, columns: Iterable[str]) -> np.ndarray:
        """One hash for each row's values of ``columns``, the same in every part."""
        total = np.zeros(self.rows, dtype=np.uint64)
        for c in columns:
            if c not in self._hashes:
                self._hashes[c] = np.frombuffer(self._row[f"{c} values"], dtype=np.uint64)[self.numbers(c)]
            total ^= self._hashes[c]
        return total

    def where_frequent(self, columns: Iterable[str], frequent: dict[str, np.ndarray]) -> np.ndarray | slice:
        """The rows whose values are frequent in all of ``columns``."""
        found = slice(None)
        for c in columns:
            if c not in self._frequent:
                self._frequent[c] = np.isin(np.frombuffer(self._row[f"{c} values"], dtype=np.uint64), frequent[c])[self.numbers(c)]
            found = self._frequent[c] if isinstance(found, slice) else found & self._frequent[c]
        return found


def _key(columns: Iterable[str]) -> Column:
    """The same hash as ``_Part.hashes``; NULL if one of ``columns`` is."""
    return reduce(lambda a, b: a.bitwiseXOR(b), map(F.col, columns), F.lit(0).cast("long"))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of a task as one row, which takes a few bytes for each of them."""
    if batches := [batch for batch in batches if batch.num_rows]:
        table = pa.Table.from_batches(batches)
        packed = {"rows": [table.num_rows]}
        for name in table.column_names:
            values = table[name].combine_chunks().dictionary_encode()
            numbers = values.indices.to_numpy()
            packed[f"{name} numbers"] = [numbers.astype(np.min_scalar_type(len(values.dictionary))).tobytes()]
            packed[f"{name} values"] = [values.dictionary.to_numpy().tobytes()]
        yield pa.RecordBatch.from_pydict(packed)


class GroupCounter:
    """Counts the groups of many sets of columns without shuffling the rows for each set.

    ``rows`` have a 64-bit hash for each value.  They are dealt once by each column with many values, so
    that all groups of the sets with this column lie within one part, where they are counted in memory.
    A group belongs to the first of these columns whose value in the group is not frequent.  What has
    only frequent values there, or no such column, repeats a lot: those rows are first summed up.
    """

    def __init__(self, rows: DataFrame, total: int) -> None:
        self.rows, self.total = rows, total
        each = rows.select(F.posexplode(F.array(*rows.columns)).alias("at", "value")).groupBy("at", "value").agg(F.count("*").alias("n"))
        often = F.when(F.col("n") > FREQUENT_ROWS, F.col("value"))
        found = {rows.columns[r[0]]: r for r in each.groupBy("at").agg(
            F.count("*"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)), F.collect_list(often)).collect()}
        #: Groups, and rows in groups of two or more, of each single column.
        self.single = {c: (found[c][1], found[c][2]) for c in rows.columns}
        self.frequent = {c: np.array(found[c][3], dtype=np.int64).view(np.uint64) for c in rows.columns}
        self.dealing = sorted((c for c in rows.columns if self.single[c][0] >= DEALING_VALUES), key=lambda c: -self.single[c][0])
        self._dealt: dict[str, DataFrame] = {}
        self._summed: DataFrame | None = None

    def leave_out(self, columns: Iterable[str]) -> None:
        """Forget ``columns`` that no set will have."""
        self.rows = self.rows.drop(*columns)
        self.dealing = [c for c in self.dealing if c in self.rows.columns]

    def _parts(self, column: str) -> DataFrame:
        """The rows without a frequent value of ``column``, dealt by it and packed."""
        if column not in self._dealt:
            kept = self.rows.where(~F.col(column).isin(self.frequent[column].view(np.int64).tolist())) if len(self.frequent[column]) else self.rows
            schema = "rows long, " + ", ".join(f"`{c} numbers` binary, `{c} values` binary" for c in self.rows.columns)
            self._dealt[column] = kept.repartition(-(-self.total // PART_ROWS), column).mapInArrow(_pack, schema).checkpoint()
        return self._dealt[column]

    def _sums(self) -> DataFrame:
        """How many rows ``n`` have the same values, those of dealing columns being NULL unless frequent."""
        if self._summed is None:
            kept = [c for c in self.rows.columns if c not in self.dealing or len(self.frequent[c])]
            values = [F.when(F.col(c).isin(self.frequent[c].view(np.int64).tolist()), F.col(c)).alias(c) if c in self.dealing else c for c in kept]
            self._summed = self.rows.select(*values).groupBy(*kept).agg(F.count("*").alias("n")).checkpoint()
        return self._summed

    def _before(self, x: Columns, column: str | None = None) -> list[str] | None:
        """Dealing columns of ``x`` before ``column`` (all without one), or None if one of them has no frequent value."""
        before = [c for c in self.dealing[:self.dealing.index(column) if column else None] if c in x]
        return before if all(len(self.frequent[c]) for c in before) else None

    def _in_parts(self, asked: dict[str, list[tuple]], count, schema: str) -> DataFrame | None:
        """``count`` of what is ``asked`` of each dealing column, over all its parts."""
        def over(questions: list[tuple]):
            def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for row in batch.to_pylist():
                        yield from count(_Part(row), questions)
            return run

        found = None
        for column, questions in asked.items():
            if questions:
                now = self._parts(column).mapInArrow(over(questions), schema)
                found = now if found is None else found.unionAll(now)
        return found

    def groups(self, sets: Iterable[Columns]) -> dict[Columns, tuple[int, int]]:
        """For each set, its number of groups and the rows in groups of two or more."""
        sets, frequent = list(sets), self.frequent
        asked = {c: [(i, sorted(x), before) for i, x in enumerate(sets) if c in x and (before := self._before(x, c)) is not None] for c in self.dealing}
        summed = [(i, sorted(x)) for i, x in enumerate(sets) if self._before(x) is not None]

        def count(part: _Part, questions: list[tuple]) -> Iterator[pa.RecordBatch]:
            found = []
            for i, x, before in questions:
                ordered = np.sort(part.hashes(x)[part.where_frequent(before, frequent)])
                n = np.diff(np.append(_runs(ordered), len(ordered)))
                found.append((i, len(n), int(n[n > 1].sum())))
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*found)], ["i", "groups", "repeated"])

        found = self._in_parts(asked, count, "i long, groups long, repeated long")
        if summed:
            keys = F.array(*[F.struct(F.lit(i).cast("long").alias("i"), _key(x).alias("x")) for i, x in summed])
            each = self._sums().select(F.explode(keys).alias("k"), "n").where("k.x is not null").groupBy("k").agg(F.sum("n").alias("n"))
            more = each.groupBy("k.i").agg(F.count("*").alias("groups"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated"))
            found = more if found is None else found.unionAll(more)
        counts = {} if found is None else {r[0]: (r[1], r[2]) for r in found.groupBy("i").agg(F.sum("groups"), F.sum("repeated")).collect()}
        return {x: counts[i] for i, x in enumerate(sets)}

    def exceptions(self, pairs: list[tuple[Columns, str]]) -> dict[tuple[Columns, str], int]:
        """For each pair of a set and a column, the rows that lack their group's most frequent value of the column."""
        if not pairs:
            return {}
        frequent = self.frequent
        asked = {c: [] for c in self.dealing}
        summed = []
        for i, (x, a) in enumerate(pairs):
            for c in self.dealing:
                if c in x and (before := self._before(x, c)) is not None:
                    asked[c].append((i, sorted(x), a, before, True))
            if (before := self._before(x)) is not None:
                if a in self.dealing:
                    asked[a].append((i, sorted(x), a, before, False))
                if a not in self.dealing or len(frequent[a]):
                    summed.append((i, sorted(x), a))

        def count(part: _Part, questions: list[tuple]) -> Iterator[pa.RecordBatch]:
            for i, x, a, before, complete in questions:
                kept = part.where_frequent(before, frequent)
                groups, rows, most = _usual(part.hashes(x)[kept], part.numbers(a)[kept])
                if complete and len(groups):  # no other part has rows of these groups, so one sum stands for them
                    groups, rows, most = groups[:1], rows.sum(keepdims=True), most.sum(keepdims=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(groups), i)), pa.array(groups.view(np.int64)), pa.array(rows), pa.array(most)],
                                                 ["i", "x", "n", "most"])

        found = self._in_parts(asked, count, "i long, x long, n long, most long")
        if summed:
            keys = F.array(*[F.struct(F.lit(i).cast("long").alias("i"), _key(x).alias("x"), F.col(a).alias("a")) for i, x, a in summed])
            each = self._sums().select(F.explode(keys).alias("k"), "n").where("k.x is not null and k.a is not null").groupBy("k").agg(F.sum("n").alias("n"))
            more = each.select("k.i", "k.x", "n", F.col("n").alias("most"))
            found = more if found is None else found.unionAll(more)
        lacking = found.groupBy("i", "x").agg((F.sum("n") - F.max("most")).alias("lacking")).groupBy("i").agg(F.sum("lacking"))
        counts = dict(lacking.collect())
        return {pair: counts[i] for i, pair in enumerate(pairs)}


def find_dependencies(table: DataFrame, columns: Iterable[str], key_exceptions: float = 0.02,
                      dependency_exceptions: float = 0.15, least_repeated: float = 0.5) -> DataFrame:
    """Minimal keys and dependencies among ``columns`` in the distinct rows of ``table``.

    A set of columns is a key if the rows beyond one per group are at most ``key_exceptions`` of all.
    It determines another column if groups of two or more rows hold at least ``least_repeated`` of
    all rows, and at most ``dependency_exceptions`` of those lack their group's most frequent value.
    NULL is a value like any other.  The empty set has one group, so it determines columns that
    hardly vary.  An empty table has no keys and no dependencies.
    """
    spark, columns = table.sparkSession, list(columns)
    shared_root(spark)
    # Numbers are smaller and faster than texts.  Equal values of two columns have different hashes.
    rows = table.select(*[F.xxhash64(F.lit(i), F.col(c).isNull(), c).alias(c) for i, c in enumerate(columns)]).distinct().checkpoint()
    total = rows.count()
    if not total:
        return spark.createDataFrame([], FOUND)
    counter = GroupCounter(rows, total)
    most_groups: dict[Columns, int] = {frozenset(): 1}
    counts: dict[Columns, tuple[int, int]] = {frozenset(): (1, total if total > 1 else 0)}
    keys: set[Columns] = set()
    determined: dict[str, list[Columns]] = {a: [] for a in columns}
    found = []

    def is_key(groups: int) -> bool:
        return total - groups <= key_exceptions * total

    def repeats(x: Columns) -> bool:
        return x in counts and counts[x][1] >= max(least_repeated * total, 1)

    def new_keys(sets: Iterable[Columns]) -> None:
        for x in sets:
            if is_key(counts[x][0]) and not any(key <= x for key in keys):
                keys.add(x)
                found.append(("key", ",".join(sorted(x)), None, total, total - counts[x][0]))

    new_keys([frozenset()])
    more_keys = not keys
    for size in range(1, len(columns) + 1):
        level = [frozenset(c) for c in combinations(columns, size)]
        for x in level:
            most_groups[x] = total if size == 1 else min(total, *(most_groups[x - {a}] * most_groups[frozenset([a])] for a in x))
        wanted = {x for x in level if more_keys and is_key(most_groups[x]) and not any(key <= x for key in keys)}
        # Sets that may determine something themselves, next time.
        wanted |= {x for x in level if size < len(columns) and all(repeats(x - {a}) for a in x)}
        open_pairs = []
        for x in (frozenset(c) for c in combinations(columns, size - 1)):
            if not repeats(x):
                continue
            allowed = dependency_exceptions * counts[x][1]
            for a in set(columns) - x:
                both = x | {a}
                least_groups = max((counts[part][0] for b in both for part in (both - {b}, frozenset([b])) if part in counts), default=1)
                if least_groups - counts[x][0] <= allowed and not any(smaller <= x for smaller in determined[a]):
                    open_pairs.append((x, a))
                    wanted.add(both)
        if not wanted:
            if not more_keys:
                break
            continue
        counts |= (now := counter.groups(wanted) if size > 1 else {x: counter.single[c] for x in wanted for c in x})
        most_groups |= {x: groups for x, (groups, _) in now.items()}
        new_keys(x for x in level if x in now)
        likely = [(x, a) for x, a in open_pairs if counts[x | {a}][0] - counts[x][0] <= dependency_exceptions * counts[x][1]]
        # Rows that are alone in their group never lack its most frequent value.
        for (x, a), lacking in counter.exceptions(likely).items():
            if lacking <= dependency_exceptions * counts[x][1]:
                determined[a].append(x)
                found.append(("dependency", ",".join(sorted(x)), a, counts[x][1], lacking))
        if size == 1:
            # Columns with nearly as many values as rows neither repeat enough to determine others, nor follow from any.
            most_values = max(1 - least_repeated * (0.5 - dependency_exceptions), 0.5 + dependency_exceptions) * total
            counter.leave_out(c for c in columns if frozenset([c]) in keys and counter.single[c][0] > most_values)
        if size == 1 and more_keys:
            # Any further key is made of the other columns, so all of them together have to be one.
            others = frozenset(columns) - frozenset().union(*keys)
            more_keys = len(others) > 1 and is_key(counter.groups({others})[others][0])
    return spark.createDataFrame(found, FOUND)


def undeclared_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and dependencies among the columns of staged sales that come from the deliveries."""
    return find_dependencies(read_table(spark, data_dir, "staged_sales"), STATED_COLUMNS)
