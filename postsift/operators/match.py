"""Match saved-search rules against posts.

Reports over all matches go through ``per_search``. It sends a search list of
usual size to all executors as a ``SearchIndex``, which judges many posts at
once with one bit per post, clause and rule. Their rows bear the searches'
numbers until the report is done.

Single matches, and lists too long to send, go through ``match_rules``. A naive theta join tests every rule against every
post. Instead each rule picks one ``all_of`` group as its anchor (a group of mentions or words rather
than ``lang:``/``is:`` when it has one, then the smallest), and the exploded
post terms are equi-joined to the exploded anchor members. Only posts that
share an anchor term with a rule become candidates; the full rule is then
checked with array functions on the candidate row. A post sharing several
anchor members with one rule is kept only under the first of them, so every
(rule, post) pair appears once without a shuffle to deduplicate.

The rule table is broadcast only when its counted size is under ``broadcast_rule_limit``; beyond that the join shuffles
on the term and adaptive execution splits hot terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import post_terms

DEFAULT_BROADCAST_RULE_LIMIT = 200_000
#: Groups, members of a group, negated terms and anchor members that get columns of their own.
WIDEST = (4, 6, 4, 6)
#: Characters of long rules that may be sent to every executor.
LONG_RULE_CHARS = 20_000_000
#: Posts that are judged at once; a multiple of 64.
POSTS_AT_ONCE = 1024
#: Rules that are judged at once. Longer lists are dealt into parts, which see each post one by one.
RULES_AT_ONCE = 20_000


def with_terms(posts: DataFrame) -> DataFrame:
    """Adds ``terms``: the distinct search terms of each post."""
    return posts.withColumn("terms", post_terms("text", "lang", "is_retweet"))


def anchored(rules: DataFrame) -> DataFrame:
    """Adds ``anchor``: the distinct members of the rule's most selective-looking group."""
    ranked = F.array_sort(
        F.transform(
            "all_of",
            lambda g: F.struct(
                F.exists(g, lambda x: x.startswith("lang:") | (x == "is:retweet"))
                .cast("int")
                .alias("generic"),
                F.size(F.array_distinct(g)).alias("n"),
                g.alias("g"),
            ),
        )
    )
    return rules.withColumn("anchor", F.array_distinct(F.element_at(ranked, 1)["g"]))


@dataclass
class RuleTable:
    """Rules ready for matching.

    ``terms`` has one row per (rule, anchor member) and ``rests`` one row per
    rule that is too long for its columns, so both grow in proportion to the
    rules' text. ``rests`` is None where all rules fit.
    """

    terms: DataFrame
    rests: DataFrame | None


def rule_table(rules: DataFrame, broadcast_rule_limit: int = DEFAULT_BROADCAST_RULE_LIMIT) -> RuleTable:
    """The table that ``rules`` (``query, all_of, none_of``) are matched with.

    In ``terms``, next to ``term`` and ``pos`` (the member's place in the
    anchor), the members of usual rules are spread into columns: ``_g{i}_{j}``
    for member j of ``all_of`` group i, ``_n{j}`` for the negated terms and
    ``_a{j}`` for the anchor members (NULL past the rule's own). These are
    tested by generated code. What a long rule has beyond ``WIDEST`` stays in
    the arrays of its row in ``rests``, with its query, and only the posts that
    meet the rest of this rule are joined to it under ``_long``.
    """
    a = anchored(rules)
    widest = a.agg(
        F.max(F.size("all_of")),
        F.max(F.aggregate("all_of", F.lit(0), lambda acc, g: F.greatest(acc, F.size(g)))),
        F.max(F.size("none_of")),
        F.max(F.size("anchor")),
    ).first()
    k, s, m, a_len = (min(n or 0, most) for n, most in zip(widest, WIDEST, strict=True))
    spread = (
        [
            F.when(F.size(F.get("all_of", i)) <= s, F.get(F.get("all_of", i), j)).alias(f"_g{i}_{j}")
            for i in range(k)
            for j in range(s)
        ]
        + [F.get("none_of", j).alias(f"_n{j}") for j in range(m)]
        + [F.get("anchor", j).alias(f"_a{j}") for j in range(a_len)]
    )
    rests = None
    if any((n or 0) > most for n, most in zip(widest, WIDEST, strict=True)):
        a = a.withColumns(
            {
                "_rest_all": F.filter("all_of", lambda g, i: ~((i < k) & (F.size(g) <= s))),
                "_rest_none": F.slice("none_of", m + 1, F.greatest(F.size("none_of") - m, F.lit(0))),
                "_rest_anchor": F.slice("anchor", a_len + 1, F.greatest(F.size("anchor") - a_len, F.lit(0))),
            }
        )
        long = F.size("_rest_all") + F.size("_rest_none") + F.size("_rest_anchor") > 0
        a = a.withColumn("_long", F.when(long, F.md5("query")))
        rests = a.where(long).select("_long", F.col("query").alias("_query"), "_rest_all", "_rest_none", "_rest_anchor")
        if rests.agg(F.sum(F.length("_query"))).first()[0] <= LONG_RULE_CHARS:
            rests = F.broadcast(rests)
        # A long rule's text would otherwise be repeated for each of its members.
        a = a.withColumn("query", F.when(~long, F.col("query")))
        spread.append(F.col("_long"))
    terms = a.select("query", *spread, F.posexplode("anchor").alias("pos", "term"))
    return RuleTable(broadcast_if_small(terms, broadcast_rule_limit), rests)


def _rule_check(columns: list[str]) -> F.Column:
    terms = F.col("terms")

    def has(c: str) -> F.Column:
        return F.coalesce(F.array_contains(terms, F.col(c)), F.lit(False))

    groups: dict[str, list[str]] = {}
    for c in columns:
        if c.startswith("_g"):
            groups.setdefault(c.split("_")[1], []).append(c)
    check = F.lit(True)
    for members in groups.values():
        hit = F.lit(False)
        for c in members:
            hit = hit | has(c)
        check = check & (F.col(members[0]).isNull() | hit)
    for c in columns:
        if c.startswith("_n"):
            check = check & ~has(c)
        elif c.startswith("_a"):
            # Members listed before the joined one must be absent, so each pair appears once.
            check = check & ((F.lit(int(c[2:])) >= F.col("pos")) | ~has(c))
    return check


def _rest_check(anchor_columns: int) -> F.Column:
    """What ``_rule_check`` can't see of a long rule; true for rules without a row in ``rests``."""
    meets = lambda members: F.coalesce(F.arrays_overlap("terms", members), F.lit(False))
    before = F.slice("_rest_anchor", F.lit(1), F.greatest(F.col("pos") - F.lit(anchor_columns), F.lit(0)))
    return F.col("_query").isNull() | (F.forall("_rest_all", meets) & ~meets(F.col("_rest_none")) & ~meets(before))


class SearchIndex:
    """Rules as numbered clauses over numbered terms, to judge many posts at once.

    A clause is a group of which a post needs one term, or a term that it must
    not have. Clauses that rules have in common are judged once. For each
    clause and rule, one bit a post tells whether the post meets it.
    """

    def __init__(self, rules: Iterable[tuple[list[list[str]], list[str]]], first: int = 0, terms: dict[str, int] | None = None):
        """``terms`` is added to, so that the parts of a long list can number their terms alike."""
        self.first = first
        self.terms = terms = {} if terms is None else terms
        clauses: dict[tuple[bool, frozenset[int]], int] = {}
        members, self.starts, self.parts, self.rule_starts = [], [], [], []
        for all_of, none_of in rules:
            wanted = {(False, frozenset(terms.setdefault(t, len(terms)) for t in group)) for group in all_of}
            self.rule_starts.append(len(self.parts))
            for clause in wanted | {(True, frozenset([terms.setdefault(t, len(terms))])) for t in none_of}:
                if clause not in clauses:
                    clauses[clause] = len(clauses)
                    self.starts.append(len(members))
                    members.extend(clause[1])
                self.parts.append(clauses[clause])
        self.members, self.parts = np.array(members, np.int32), np.array(self.parts, np.int32)
        self.negated = np.array([negated for negated, _ in clauses], bool)

    def known(self, posts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the terms that rules name, and the place of the post that each stands in."""
        terms = pc.index_in(posts.flatten(), value_set=pa.array(list(self.terms), pa.string()))
        sizes = np.diff(posts.offsets.to_numpy())
        known = np.flatnonzero(terms.is_valid().to_numpy(zero_copy_only=False))
        return terms.take(pa.array(known)).to_numpy(), np.repeat(np.arange(len(sizes)), sizes)[known]

    def met(self, term: np.ndarray, post: np.ndarray) -> np.ndarray:
        """One row of bits for each rule: which of ``POSTS_AT_ONCE`` posts, given by their known terms, meet it."""
        has = np.zeros((len(self.terms), POSTS_AT_ONCE), bool)
        has[term, post] = True
        bits = np.packbits(has, axis=1, bitorder="little").view(np.uint64)
        met = np.bitwise_or.reduceat(bits[self.members], self.starts, axis=0)
        met[self.negated] = ~met[self.negated]
        return np.bitwise_and.reduceat(met[self.parts], self.rule_starts, axis=0)

    def matches(self, posts: pa.ListArray) -> pa.ListArray:
        """For each post, given by its terms, the numbers, from ``first`` on, of the rules that it meets."""
        term, post = self.known(posts)
        sizes = np.diff(posts.offsets.to_numpy())
        counts, found = [], []
        for first in range(0, len(sizes), POSTS_AT_ONCE):
            a, b = np.searchsorted(post, (first, first + POSTS_AT_ONCE))
            met = self.met(term[a:b], post[a:b] - first)
            pairs = np.flatnonzero(np.unpackbits(met.view(np.uint8), bitorder="little").view(bool))
            at = (pairs % POSTS_AT_ONCE).astype(np.uint16)
            inside = at < len(sizes) - first
            pairs, at = pairs[inside], at[inside]
            counts.append(np.bincount(at, minlength=POSTS_AT_ONCE)[: len(sizes) - first])
            found.append((pairs // POSTS_AT_ONCE + self.first).astype(np.int32)[np.argsort(at, kind="stable")])
        offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


@dataclass
class SentRules:
    """Rules at the executors, in parts, and their texts: ``search`` (the rule's number in order of the texts), ``query``."""

    parts: list[list[tuple[list[list[str]], list[str]]]]
    names: DataFrame

    @cached_property
    def shared(self):
        terms: dict[str, int] = {}
        indexes = [SearchIndex(part, i * RULES_AT_ONCE, terms) for i, part in enumerate(self.parts)]
        return self.names.sparkSession.sparkContext.broadcast(indexes)


def send_rules(rules: DataFrame, broadcast_rule_limit: int = DEFAULT_BROADCAST_RULE_LIMIT) -> SentRules | RuleTable:
    """``rules`` (``query, all_of, none_of``) as they are matched: sent to all executors unless they are too many."""
    rules = rules.select("query", "all_of", "none_of")
    n, chars = rules.agg(F.count(F.lit(1)), F.sum(F.length("query"))).first()
    if n > broadcast_rule_limit or (chars or 0) > LONG_RULE_CHARS:
        return rule_table(rules, broadcast_rule_limit)
    rows = sorted(rules.collect(), key=lambda r: r["query"])
    parts = [[(r["all_of"], r["none_of"]) for r in rows[i : i + RULES_AT_ONCE]] for i in range(0, len(rows), RULES_AT_ONCE)]
    names = rules.sparkSession.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], "search int, query string")
    return SentRules(parts, names)


def numbered_matches(rules: SentRules, posts: DataFrame) -> DataFrame:
    """Every (rule, post) match: the post's columns plus ``search``, the rule's number in ``rules.names``."""
    shared = rules.shared

    @F.arrow_udf("array<int>")
    def find(terms: pa.Array, part: pa.Array) -> pa.Array:
        return shared.value[part[0].as_py()].matches(terms)

    found = [find("terms", F.lit(i)) for i in range(len(rules.parts))] or [F.array().cast("array<int>")]
    return with_terms(posts).select(*posts.columns, F.explode(F.concat(*found)).alias("search"))


def broadcast_if_small(df: DataFrame, limit: int) -> DataFrame:
    """Marks ``df`` for broadcast only after counting it at or under ``limit`` rows.

    Tables derived from the saved-search list are small by nature, but the list
    is an input: one of unexpected size falls back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= limit else df


def match_rules(
    rules: DataFrame,
    posts: DataFrame,
    broadcast_rule_limit: int = DEFAULT_BROADCAST_RULE_LIMIT,
) -> DataFrame:
    """Every (rule, post) match: the post's columns plus ``query``.

    ``rules`` holds ``query, all_of, none_of``; ``posts`` needs ``id, text,
    lang, is_retweet`` and may carry any other columns, which pass through.
    """
    return match_with_rule_table(rule_table(rules, broadcast_rule_limit), posts)


def per_search(
    rules: DataFrame,
    posts: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    broadcast_rule_limit: int = DEFAULT_BROADCAST_RULE_LIMIT,
) -> DataFrame:
    """``report(match_rules(rules, posts))`` for a report that keeps ``query`` apart but never looks at its text.

    The report gets the searches' numbers as ``query``, so that their texts are
    not moved with every match; its result bears the texts.
    """
    sent = send_rules(rules, broadcast_rule_limit)
    if isinstance(sent, RuleTable):
        return report(match_with_rule_table(sent, posts))
    found = report(numbered_matches(sent, posts).withColumnRenamed("search", "query"))
    named = found.withColumnRenamed("query", "search").join(F.broadcast(sent.names), "search")
    return named.select(*found.columns)


def match_with_rule_table(rules: RuleTable, posts: DataFrame) -> DataFrame:
    """Matching against a prepared (and possibly broadcast) rule table.

    A candidate row survives when every ``all_of`` group has a member among
    the post's terms, no negated term is among them, and no anchor member
    listed before the joined one is among them (so each pair appears once).
    """
    spread = [c for c in rules.terms.columns if c[:2] in ("_g", "_n", "_a")]
    candidates = with_terms(posts).withColumn("term", F.explode("terms"))
    found = candidates.join(rules.terms, "term").where(_rule_check(spread))
    if rules.rests is not None:
        found = found.join(rules.rests, "_long", "left").where(_rest_check(sum(c.startswith("_a") for c in spread)))
        found = found.withColumn("query", F.coalesce("query", "_query"))
    return found.drop("term", "pos", "terms", "_long", "_query", "_rest_all", "_rest_none", "_rest_anchor", *spread)
