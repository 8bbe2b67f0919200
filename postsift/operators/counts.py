"""Counts of matches per search, taken from bits instead of one row a match.

Posts and searches together have far more matches than either has rows. So
posts are sent on as the numbers of the terms that searches name, side by side
with those of the same group (an hour, an author), and a task counts the bits
that tell which of a group's posts meet each search. Only counts leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsift.operators.match import (
    DEFAULT_BROADCAST_RULE_LIMIT, POSTS_AT_ONCE, RuleTable, SearchIndex, SentRules, match_with_rule_table, send_rules, with_terms,
)
from postsift.session import checkpointed

#: Rows that a task gathers before it hands them on.
ROWS_AT_ONCE = 50_000
#: Counts per day and search that a task holds before it hands them on.
COUNTS_HELD = 20_000_000
#: Searches on each side of a square of pairs that is counted at once.
SIDE = 2_000


def numbered_posts(rules: SentRules, posts: DataFrame) -> DataFrame:
    """``posts`` without the columns that are searched, plus ``known``: the numbers of the terms that rules name."""
    shared = rules.shared

    @F.arrow_udf("array<int>")
    def known(terms: pa.Array) -> pa.Array:
        if not shared.value:
            return pa.array([[]] * len(terms), pa.list_(pa.int32()))
        term, post = shared.value[0].known(terms)
        ends = np.bincount(post, minlength=len(terms)).cumsum()
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(term, pa.int32()))

    kept = [c for c in posts.columns if c not in ("text", "lang", "is_retweet")]
    return with_terms(posts).select(*kept, known("terms").alias("known"))


def side_by_side(posts: DataFrame, keys: list[str]) -> DataFrame:
    """Numbered posts in order of ``keys``, over tasks of like size: a large group is spread over neighbouring ones."""
    posts = checkpointed(posts).where(F.size("known") > 0)
    return posts.repartitionByRange(*keys, F.xxhash64("known")).sortWithinPartitions(*keys)


def _blocks(indexes: list[SearchIndex], known: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """The first post of each block, and for every 64 posts of it a row with one word of bits a rule."""
    sizes = np.diff(known.offsets.to_numpy())
    post, term = np.repeat(np.arange(len(sizes)), sizes), known.flatten().to_numpy()
    for first in range(0, len(sizes), POSTS_AT_ONCE):
        a, b = np.searchsorted(post, (first, first + POSTS_AT_ONCE))
        yield first, np.ascontiguousarray(np.concatenate([i.met(term[a:b], post[a:b] - first) for i in indexes]).T)


def _between(a: int, b: int) -> np.ndarray:
    """A column of words with the bits from ``a`` up to ``b`` set."""
    return np.frombuffer(((1 << b) - (1 << a)).to_bytes(POSTS_AT_ONCE // 8, "little"), np.uint64)[:, None]


def _runs(indexes: list[SearchIndex], batch: pa.RecordBatch, keys: int) -> Iterator[tuple[tuple, int, int, int, np.ndarray]]:
    """Posts of one block with equal keys: the keys, the block's first post, where they begin and end in it, its bits."""
    columns = batch.columns[:keys]
    starts = np.unique(np.concatenate([[0], *(pc.run_end_encode(c).run_ends.to_numpy() for c in columns)]))
    starts = starts[starts < batch.num_rows]
    values = list(zip(*(c.take(pa.array(starts)) for c in columns), strict=True)) or [()]
    ends = np.append(starts[1:], batch.num_rows)
    for first, words in _blocks(indexes, batch.column("known")):
        last = min(first + POSTS_AT_ONCE, batch.num_rows)
        for g in range(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, last)):
            yield values[g], first, int(max(starts[g] - first, 0)), int(min(ends[g], last) - first), words


def _groups(indexes: list[SearchIndex], batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """For posts in order of their first ``keys`` columns: each group's keys, and how many of its posts meet each rule."""
    key, total = None, None
    for batch in batches if indexes else ():
        for value, _, a, b, words in _runs(indexes, batch, keys) if batch.num_rows else ():
            i, j = a // 64, -(-b // 64)
            found = np.bitwise_count(words[i:j] & _between(a, b)[i:j]).sum(axis=0, dtype=np.int64)
            if total is not None and value == key:
                total += found
                continue
            if total is not None:
                yield key, total
            key, total = value, found
    if total is not None:
        yield key, total


def _gathered(parts: Iterable[list[pa.Array]], names: list[str]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for columns in parts:
        held.append(pa.RecordBatch.from_arrays(columns, names=names))
        rows += len(columns[0])
        if rows >= ROWS_AT_ONCE:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if held:
        yield pa.concat_batches(held)


def _rows(groups: Iterable[tuple[tuple, np.ndarray]]) -> Iterator[list[pa.Array]]:
    for key, found in groups:
        at = np.flatnonzero(found)
        yield [*(pa.repeat(k, len(at)) for k in key), pa.array(at, pa.int32()), pa.array(found[at])]


def _largest(groups: Iterator[tuple[tuple, np.ndarray]], most: int) -> Iterator[list[pa.Array]]:
    """Rows of the first and the last group, which other tasks may hold as well, and each rule's ``most`` largest others."""
    first, last = next(groups, None), next(groups, None)
    yield from _rows(g for g in [first] if g)
    keys, size, place = [], None, None
    for group in groups:
        (key,), found = last
        last = group
        if size is None:
            size, place = np.zeros((most, len(found)), np.int64), np.zeros((most, len(found)), np.int64)
        better = np.flatnonzero(found > size[-1])
        if len(better):
            sizes = np.concatenate([size[:, better], found[None, better]])
            places = np.concatenate([place[:, better], np.full((1, len(better)), len(keys))])
            order = np.argsort(-sizes, axis=0, kind="stable")[:most]
            size[:, better], place[:, better] = np.take_along_axis(sizes, order, 0), np.take_along_axis(places, order, 0)
            keys.append(key)
    yield from _rows(g for g in [last] if g)
    if keys:
        rank, rule = np.nonzero(size)
        key = pa.array([k.as_py() for k in keys], keys[0].type).take(pa.array(place[rank, rule]))
        yield [key, pa.array(rule, pa.int32()), pa.array(size[rank, rule])]


def named(counts: DataFrame, rules: SentRules) -> DataFrame:
    """``counts`` with the searches' texts, ``query``, for their numbers, ``search``."""
    return counts.join(F.broadcast(rules.names), "search").select("query", *[c for c in counts.columns if c != "search"])


def match_counts(
    rules: DataFrame,
    posts: DataFrame,
    keys: list[str],
    few: bool = False,
    most: int | None = None,
    broadcast_rule_limit: int = DEFAULT_BROADCAST_RULE_LIMIT,
) -> DataFrame:
    """``query, *keys, posts``: how many of the posts that have the same ``keys`` each rule matches, if any.

    ``few`` says that there are few different keys, so that posts can be counted
    where they are read. With ``most`` and a single key, groups that are not
    among a rule's ``most`` largest (the smaller key first if equal) may be left out.
    """
    searched = posts.select(*[F.col(k).alias(f"key_{k}") for k in keys], "text", "lang", "is_retweet")
    sent = send_rules(rules, broadcast_rule_limit)
    names = [f"key_{k}" for k in keys]
    renamed = dict(zip(names, keys, strict=True))
    if isinstance(sent, RuleTable):
        counts = match_with_rule_table(sent, searched).groupBy("query", *names).agg(F.count(F.lit(1)).alias("posts"))
        return counts.withColumnsRenamed(renamed)
    narrow = numbered_posts(sent, searched)
    if not few:
        narrow = side_by_side(narrow, names)
    return numbered_counts(sent, narrow, names, few, most).withColumnsRenamed(renamed)


def numbered_counts(rules: SentRules, posts: DataFrame, keys: list[str], few: bool = False, most: int | None = None) -> DataFrame:
    """``match_counts`` of numbered posts, which stand side by side unless there are ``few`` different ``keys``."""
    shared = rules.shared
    if few and keys:
        posts = posts.sortWithinPartitions(*keys)
    posts = posts.select(*keys, "known")
    schema = StructType([posts.schema[k] for k in keys]).add("search", "integer").add("posts", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _groups(shared.value, batches, len(keys))
        return _gathered(_largest(groups, most) if most else _rows(groups), schema.names)

    counts = posts.mapInArrow(count, schema).groupBy("search", *keys).agg(F.sum("posts").alias("posts"))
    return named(counts, rules)


def found_for(rules: SentRules, posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Each of the numbered ``posts`` once for every group of searches that finds it, with the group's name.

    ``groups`` has a row for each search of a group: its text, ``query``, and the
    name, a string. However many searches of a group find a post, it gives one row.
    """
    (name,) = (c for c in groups.columns if c != "query")
    members = groups.join(rules.names, "query").select(name, "search").distinct().orderBy(name, "search").collect()
    starts = [i for i, m in enumerate(members) if i == 0 or m[0] != members[i - 1][0]]
    names, searches = [members[i][0] for i in starts], np.array([m[1] for m in members], np.int64)
    shared = rules.shared
    schema = StructType(posts.schema.fields).add(name, "string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(names, pa.string())
        for batch in batches if names else ():
            for first, words in _blocks(shared.value, batch.column("known")):
                found = np.ascontiguousarray(np.bitwise_or.reduceat(words[:, searches], starts, axis=1).T)
                bits = np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[:, : batch.num_rows - first]
                group, post = np.nonzero(bits)
                rows = batch.take(pa.array(post + first)).columns
                yield pa.RecordBatch.from_arrays([*rows, texts.take(pa.array(group))], names=schema.names)

    return posts.where(F.size("known") > 0).mapInArrow(find, schema)


def daily_members(rules: SentRules, posts: DataFrame, day: str, member: str) -> DataFrame:
    """``query, <day>, members, new``: who has a match on each day, and how many of them have no earlier one."""
    shared = rules.shared
    keys = [member, day]
    narrow = side_by_side(numbered_posts(rules, posts.select(*keys, "text", "lang", "is_retweet")), keys)
    # Members at both ends of a task may have posts in others; they are handed on one by one (``single``).
    schema = StructType([narrow.schema[k] for k in keys]).add("search", "integer")
    schema = schema.add("single", "boolean").add("members", "long").add("new", "long")

    def rows(days: dict, who: pa.Scalar, single: bool) -> Iterator[list[pa.Array]]:
        for d, (members, new) in days.items():
            at = np.flatnonzero(members)
            n = len(at)
            yield [pa.repeat(who, n), pa.repeat(d, n), pa.array(at, pa.int32()), pa.repeat(single, n), pa.array(members[at]), pa.array(new[at])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        total: dict = {}
        first, held = True, None
        for (who,), groups in groupby(_groups(shared.value, batches, 2), lambda g: g[0][:1]):
            if held:
                for d, (members, new) in held[1].items():
                    if d not in total:
                        total[d] = np.zeros((2, len(members)), np.int64)
                    total[d][0] += members
                    total[d][1] += new
                if len(total) * total[d][0].size > COUNTS_HELD:
                    yield from rows(total, who, False)
                    total = {}
            days, seen = {}, False
            for (_, d), found in groups:
                has = found > 0
                days[d] = has, has & ~seen & d.is_valid
                seen = has | seen if d.is_valid else seen
            if first:
                yield from rows({d: np.array(x, np.int64) for d, x in days.items()}, who, True)
            held, first = None if first else (who, days), False
        if held:
            yield from rows({d: np.array(x, np.int64) for d, x in held[1].items()}, held[0], True)
            yield from rows(total, held[0], False)

    found = checkpointed(narrow.mapInArrow(lambda batches: _gathered(count(batches), schema.names), schema))
    single = found.where("single").groupBy("search", member, day).agg(F.lit(1).alias("members"))
    since = single.groupBy("search", member).agg(F.min(day).alias("since"))
    same = F.col(f"m.{member}").eqNullSafe(F.col(f"s.{member}")) & (F.col("m.search") == F.col("s.search"))
    single = single.alias("m").join(since.alias("s"), same).select("m.search", day, "members", (F.col(day) == F.col("since")).cast("int").alias("new"))
    every = found.where("not single").select("search", day, "members", "new").unionByName(single)
    return named(every.groupBy("search", day).agg(F.sum("members").alias("members"), F.coalesce(F.sum("new"), F.lit(0)).alias("new")), rules)


def first_matches(rules: SentRules, posts: DataFrame, group: str, order: list[str], most: int) -> DataFrame:
    """``posts`` with ``query``: at least the first ``most`` matches of each rule and ``group``, by ascending ``order``.

    A rule that has its fill in a task looks at no more posts of the group there.
    """
    shared = rules.shared
    narrow = side_by_side(numbered_posts(rules, posts), [group, *order])
    kept = [c for c in narrow.columns if c != "known"]
    narrow = narrow.select(group, *[c for c in kept if c != group], "known")
    schema = StructType([f for f in narrow.schema if f.name != "known"]).add("search", "integer")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, left = None, None
        for batch in batches if shared.value else ():
            for (value,), first, a, b, words in _runs(shared.value, batch, 1) if batch.num_rows else ():
                if left is None or value != key:
                    key, left = value, np.full(words.shape[1], most)
                inside = words & _between(a, b)
                open_ = np.flatnonzero((left > 0) & inside.any(axis=0))
                bits = np.unpackbits(np.ascontiguousarray(inside[:, open_].T).view(np.uint8), axis=1, bitorder="little").view(bool)
                rule, post = np.nonzero(bits)
                place = np.arange(len(rule)) - np.searchsorted(rule, rule)
                take = place < left[open_][rule]
                rule, post = open_[rule[take]], post[take]
                left -= np.bincount(rule, minlength=len(left))
                rows = batch.take(pa.array(post + first)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(rule, pa.int32())], names=schema.names)

    return named(narrow.mapInArrow(find, schema), rules)


def open_counts(rules: SentRules, posts: DataFrame, chosen: list[int]) -> DataFrame:
    """``search, posts``: matches of each rule among the numbered ``posts`` that none of the ``chosen`` rules finds."""
    shared = rules.shared

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches if shared.value else ():
            for _, words in _blocks(shared.value, batch.column("known")):
                found = np.bitwise_or.reduce(words[:, chosen], axis=1, keepdims=True)
                total = total + np.bitwise_count(words & ~found).sum(axis=0, dtype=np.int64)
        yield from _gathered(_rows([((), total)] if np.any(total) else []), ["search", "posts"])

    counts = posts.select("known").mapInArrow(count, "search int, posts bigint")
    return counts.groupBy("search").agg(F.sum("posts").alias("posts"))


def found_by_any(rules: SentRules, posts: DataFrame) -> int:
    """How many of the numbered ``posts`` at least one rule matches."""
    shared = rules.shared

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if shared.value else ():
            found = sum(int(np.bitwise_count(np.bitwise_or.reduce(words, axis=1)).sum()) for _, words in _blocks(shared.value, batch.column("known")))
            yield pa.RecordBatch.from_arrays([pa.array([found], pa.int64())], names=["posts"])

    return posts.select("known").mapInArrow(count, "posts bigint").agg(F.sum("posts")).first()[0] or 0


def shared_matches(rules: SentRules, posts: DataFrame) -> DataFrame:
    """``a, b, posts``: how many of the numbered ``posts`` two rules both match, for numbers ``a <= b``.

    Posts with the same known terms are taken once, with their number. Rules are
    paired in squares of ``SIDE`` by ``SIDE``, and each task counts parts of a few squares.
    """
    shared, side = rules.shared, SIDE
    n = -(-sum(map(len, rules.parts)) // side)
    squares = F.array(*[F.lit(i * n + j) for i in range(n) for j in range(i, n)]).cast("array<int>")
    kinds = checkpointed(posts.groupBy(F.array_sort("known").alias("known")).agg(F.count(F.lit(1)).alias("n")))
    dealt = kinds.select(F.explode(squares).alias("square"), "n", "known")
    dealt = dealt.repartitionByRange("square", F.xxhash64("known")).sortWithinPartitions("square")

    def rows(square: int, total: np.ndarray) -> Iterator[pa.RecordBatch]:
        i, j = divmod(square, n)
        for x, found in enumerate(total):
            at = np.flatnonzero(found)
            at = at[at + j * side >= x + i * side]
            a = np.full(len(at), x + i * side, np.int32)
            yield [pa.array(a), pa.array((at + j * side).astype(np.int32)), pa.array(found[at].astype(np.int64))]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        square, total = None, None
        for batch in batches:
            weights = batch.column("n").to_numpy()
            for (value,), first, a, b, words in _runs(shared.value, batch, 1) if batch.num_rows else ():
                if square != value.as_py():
                    if total is not None:
                        yield from rows(square, total)
                    square, total = value.as_py(), 0
                one, two = (
                    np.unpackbits(np.ascontiguousarray(words[:, k * side : (k + 1) * side].T).view(np.uint8), axis=1, bitorder="little")[:, a:b]
                    for k in divmod(square, n)
                )
                weight = weights[first + a : first + b]
                # Whole numbers below 2 to the power of 24 are exact in single precision.
                exact = np.float32 if weight.sum() < 1 << 24 else np.float64
                total = total + (one * weight.astype(exact)) @ two.T.astype(exact)
                total = total.astype(np.float64, copy=False)
        if total is not None:
            yield from rows(square, total)

    found = dealt.mapInArrow(lambda batches: _gathered(parts(batches), ["a", "b", "posts"]), "a int, b int, posts bigint")
    return found.groupBy("a", "b").agg(F.sum("posts").alias("posts"))
