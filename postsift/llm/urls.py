"""Allowing or blocking web addresses: written rules first, a boosted-tree classifier for the rest.

The classifier learns from the addresses that the rules decide. It sees only
their lexical form: lengths, depth, share of digits, entropy, parameters, and
how common and how often blocked the host's suffix is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.sampling import bounded_sample
from postsift.llm.text import ascii_lower
from postsift.session import checkpoint_root, checkpointed
from postsift.sources.tables import read_table

#: Addresses decided by rules to learn from.
TRAINING_ROWS = 5_000
#: A suffix with at least this share of all addresses is frequent, so there are at most 10,000 of them.
FREQUENT = 1 / 10_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
FEATURES = (
    "length", "host_length", "path_length", "depth", "labels", "digits", "host_digits", "hyphens", "parameters",
    "has_fragment", "entropy", "suffix_seen", "suffix_blocked",
)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _deciding(rules: tuple[Rule, ...], give: str) -> Column:
    """The longest fitting rule, or its verdict; null if none fits."""
    host, path = F.col("host"), F.col("path")
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.lit(str(r) if give == "rule" else r.verdict),
        )
        for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character of the characters' frequencies."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    chars = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(chars, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))


def _lexical(address: Column) -> dict[str, Column]:
    host, path = F.col("host"), F.col("path")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    share = lambda text, pattern: count(text, pattern) / F.greatest(F.length(text), F.lit(1))
    return {
        "length": F.length(address).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": count(path, "/[^/]"),
        "labels": count(host, "[^.]+"),
        "digits": share(address, "[0-9]"),
        "host_digits": share(host, "[0-9]"),
        "hyphens": count(host, "-"),
        "parameters": count(address, "[?&][^=&#]+="),
        "has_fragment": count(address, "^[^#]*#"),
        "entropy": _entropy(address),
    }


def _with_suffix_statistics(addresses: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``addresses(host, ...)`` with ``suffix_seen`` and ``suffix_blocked`` of their suffix.

    Frequent suffixes are sent to the addresses, and only the others' addresses
    are brought together by suffix, so no suffix is too much for one task.
    """
    statistics = ["suffix_seen", "suffix_blocked"]
    frequent = F.broadcast(suffixes.where(F.col("share") >= FREQUENT).drop("share"))
    found = addresses.withColumn("suffix", F.substring_index("host", ".", -2)).join(frequent, "suffix", "left")
    rare = suffixes.where(F.col("share") < FREQUENT)
    if rare.isEmpty():
        return found.drop("suffix")
    rare = rare.select(F.col("suffix").alias("rare"), *[F.col(c).alias(f"rare_{c}") for c in statistics])
    # Addresses that are done spread over all tasks; no suffix holds a slash.
    done = F.concat(F.lit("/"), F.xxhash64("host", "path", "address").cast("string"))
    found = found.withColumn("rare", F.when(F.col("suffix_seen").isNull(), F.col("suffix")).otherwise(done)).join(rare, "rare", "left")
    return found.withColumns({c: F.coalesce(c, f"rare_{c}") for c in statistics}).drop("suffix", "rare", *[f"rare_{c}" for c in statistics])


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``chance``, the classifier's chance of block.

    A fitting rule decides, the longest if several fit; the classifier decides
    the rest at 0.5. Null addresses and those without ``://`` have an empty host
    and path. If the rules decide no address, or all alike, the classifier has
    nothing to tell apart and the rest gets that one verdict, else ``allow``.
    Columns of ``pages`` with the new names are replaced.
    """
    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    seen = pages.withColumns({"host": host_of(F.col(f"`{url}`")), "path": path_of(F.col(f"`{url}`"))})
    seen = seen.withColumns({"rule": _deciding(rules, "rule"), "verdict": _deciding(rules, "verdict")})
    narrow = seen.select(address.alias("address"), "host", "path", "verdict")
    blocked = (F.col("verdict") == "block").cast("double")
    share = F.count(F.lit(1)) / F.lit(max(1, narrow.count()))
    suffixes = checkpointed(
        narrow.groupBy(F.substring_index("host", ".", -2).alias("suffix")).agg(
            share.alias("share"),
            F.log1p(share).alias("suffix_seen"),
            ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 1) / (F.count("verdict") + 2)).alias("suffix_blocked"),
        )
    )
    sample = bounded_sample(narrow.where("verdict is not null"), "address", TRAINING_ROWS)
    train = _with_suffix_statistics(sample, suffixes)
    train = train.withColumns(_lexical(F.col("address"))).withColumn("label", F.when(blocked == 1, 1.0).otherwise(0.0))
    verdicts = {r[0] for r in narrow.select("verdict").distinct().collect()} - {None}
    if len(verdicts) < 2:
        only = next(iter(verdicts), "allow")
        return seen.withColumns({"chance": F.lit(float(only == "block")), "verdict": F.coalesce("verdict", F.lit(only))})
    checkpoint_root(pages.sparkSession)
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7, maxBins=32)
    model = trees.fit(gather.transform(train).select("features", "label"))
    added = {"host", "path", "rule", "verdict", "chance"}
    kept = [c for c in pages.columns if c not in added]
    # Held in one column, the pages' own columns can't be mistaken for features.
    row = F.struct(F.lit(0).alias("no column"), *[F.col(f"`{c}`") for c in kept]).alias("row")
    wide = _with_suffix_statistics(seen.select(row, address.alias("address"), "host", "path", "rule", "verdict"), suffixes)
    wide = wide.withColumns(_lexical(F.col("address")))
    judged = model.transform(gather.transform(wide)).withColumn("chance", vector_to_array("probability")[1])
    return judged.select(
        *[F.col(f"row.`{c}`") for c in kept],
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("chance") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "chance",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by which rule, and the classifier's view of it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "chance")
