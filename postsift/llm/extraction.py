"""Main text of web pages, by wrappers inferred from the pages of each host.

A page becomes a stream of text slots, each named by the block elements around
it; repeated slots or groups of slots are folded. The streams of a host are
aligned one after another: what only some pages hold becomes optional, what
comes several times repeated. The result is a regular expression without
alternatives. Text that nearly all different pages of a host have at one place
belongs to the wrapper and is the site's own; what is left in a slot is the
page's. Partial wrappers are inferred next to the data and merged in two steps,
so a host with very many pages is never gathered in one place.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postsift.llm.urls import host_of
from postsift.session import checkpointed
from postsift.sources.tables import read_table

#: Wrappers are sent to all executors below this many characters in total, else joined by host.
SENT_CHARS = 20_000_000
#: A text is the site's own if this share of the different pages with its slot have it, and this many at least; in articles more.
SAME_SHARE = 0.8
SAME_ON_PAGES = 5
SAME_IN_ARTICLES = 10
LONGEST_GROUP = 4

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section select summary"
    " table tbody td tfoot th thead tr ul".split()
)
NEVER_TEXT = frozenset("aside button dialog fieldset footer form head menu nav select".split())
NEVER_TEXT_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " login masthead menu modal nav navbar navigation newsletter notice popup promo related share sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def slots(page: str) -> Iterator[tuple[str, str]]:
    """Each block of text in page order, with the block elements that hold it, such as ``div.ad/p``."""
    open_: list[tuple[str, str]] = []  # each open block element with the path of what it holds
    depth: Counter[str] = Counter()
    path, text, at = "", [], 0

    def close() -> None:
        depth[open_.pop()[0]] -= 1

    def block() -> Iterator[tuple[str, str]]:
        joined = "".join(text)
        text.clear()
        if joined := " ".join(html.unescape(joined).split()):
            yield path, joined

    for token in _TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        if token["end"]:
            closed = depth[tag] == 0  # else all that was left open inside ends too
            while not closed:
                closed = open_[-1][0] == tag
                close()
        else:
            if open_ and open_[-1][0] in ("p", "li", "dt", "dd", "hr") and (open_[-1][0] != "li" or tag == "li"):
                close()  # these end where the next block begins
            names = " ".join("".join(x) for x in _NAMES.findall(token["rest"]))
            names = sorted(set(re.sub(r"\d+", "0", names.lower()).split()))
            name, around = ".".join([tag, *names]), open_[-1][1] if open_ else ""
            if tag in ("html", "body") or name in around.split("/"):
                name = ""
            open_.append((tag, "/".join(filter(None, (around, name)))))
            depth[tag] += 1
        path = open_[-1][1] if open_ else ""
    text.append(page[at:])
    yield from block()


# A wrapper's parts are lists of [slots of a group, optional, repeated].


def fold(names: list[str]) -> list[list]:
    """The stream with each run of equal groups of up to four slots as one repeated part."""
    parts, i = [], 0
    while i < len(names):
        for size in range(1, LONGEST_GROUP + 1):
            group, end = names[i : i + size], i + size
            while names[end : end + size] == group:
                end += size
            if end > i + size:
                break
        else:
            group, end = names[i : i + 1], i + 1
        parts.append([group, False, end > i + len(group)])
        i = end
    return parts


def align(one: list[list], two: list[list]) -> list[list]:
    """One list of parts that fits what either fits."""
    if one == two:
        return one
    keys = [["\n".join(p[0]) for p in parts] for parts in (one, two)]
    merged: list[list] = []
    for kind, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [[p[0], p[1] or q[1], p[2] or q[2]] for p, q in zip(one[a:b], two[c:d], strict=True)]
        else:
            merged += [[p[0], True, p[2]] for p in one[a:b] + two[c:d]]
    tidy: list[list] = []
    for part in merged:  # the same group twice in a row is one that repeats
        if tidy and tidy[-1][0] == part[0]:
            tidy[-1] = [part[0], tidy[-1][1] and part[1], True]
        else:
            tidy.append(part)
    return tidy


def page_wrapper(page: str) -> list[list]:
    """The wrapper of a single page."""
    return fold([name for name, _ in slots(page)])


def text_key(name: str, text: str = "") -> int:
    """A number for a text in a slot, or for the slot itself."""
    return int.from_bytes(blake2b(f"{name}\n{text}".encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def _role(name: str) -> str:
    """``article``, ``framed``, ``other``, ``named`` or ``never``, by the elements around a slot.

    ``framed`` is article text inside an element with a name such as ``right-sidebar``:
    either the page's layout is called so, or it is a teaser in a sidebar. ``named``
    is other text in blocks inside such an element.
    """
    role, named, framed = "other", 0, False
    for element in name.split("/"):
        tag, *names = element.split(".")
        if tag in NEVER_TEXT or (tag == "header" and role != "article"):
            return "never"
        if tag in ("article", "main"):
            role, named, framed = "article", 0, framed or bool(named)
        words = {w for x in names for w in re.split(r"[^a-z]+", x)}
        last = tag != "main" and bool(words & NEVER_TEXT_NAMES)
        named += last
    if named:
        return "named" if named == 1 and not last and role == "other" else "never"
    return "framed" if framed else role


def slot_roles(parts: list[list]) -> dict[str, str]:
    """What the slots of a host's wrapper hold."""
    return {name: _role(name) for part in parts for name in part[0]}


def main_text(page: str, roles: dict[str, str], site: dict[int, int] | None = None) -> str:
    """The page's article blocks, one per line, without the texts in ``site`` (their keys, with the number of pages).

    A page without article elements has the longer of its framed and its other
    blocks, and if all of these lie in one element named like a menu or a notice,
    that element is the page's layout.
    """
    found: dict[str, list[str]] = {"article": [], "framed": [], "other": [], "named": []}
    site_text = False
    for name, text in slots(page):
        role = roles.get(name) or _role(name)
        same = site.get(text_key(name, text), 0) if site else 0
        if same >= (SAME_ON_PAGES if role == "other" else SAME_IN_ARTICLES):
            site_text = site_text or role != "never"
            continue
        found.setdefault(role, []).append(text)
    text = found["article"] or max(found["framed"], found["other"], key=lambda texts: sum(map(len, texts)))
    return "\n".join(text or ([] if site_text else found["named"]))


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    wrappers = (json.loads(text) for text in sorted(rows["wrapper"]))
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(reduce(align, wrappers))]})


def _site_texts(texts: DataFrame) -> DataFrame:
    """``host, site``: the keys of texts that most pages have in their slot, with the number of these pages."""
    seen = texts.dropDuplicates(["host", "page"]).select("host", F.inline("texts")).groupBy("host", "slot", "text").count()
    common = seen.where((F.col("count") >= SAME_ON_PAGES) & F.col("text").isNotNull())
    slots_of = seen.where("text is null").select("host", "slot", F.col("count").alias("pages"))
    own = common.join(slots_of, ["host", "slot"]).where(F.col("count") >= SAME_SHARE * F.col("pages"))
    return own.groupBy("host").agg(F.map_from_entries(F.collect_set(F.struct("text", "count"))).alias("site"))


def infer_wrappers(pages: DataFrame, host: Column, page: str = "html") -> DataFrame:
    """``host, wrapper, site``: each host's wrapper as JSON, from all of its pages, and the site's own texts in it."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wrappers: dict[str, list] = {}
            rows = []
            for name, text in zip(batch["host"], batch["page"], strict=True):
                found = list(slots(text))
                own = fold([slot for slot, _ in found])
                wrappers[name] = align(wrappers[name], own) if name in wrappers else own
                texts = [(text_key(slot), text_key(slot, x)) for slot, x in set(found)] + [(text_key(x), None) for x in {s for s, _ in found}]
                rows.append((name, None, text_key(text), texts))
            rows += [(name, json.dumps(w), None, None) for name, w in wrappers.items()]
            yield pd.DataFrame(rows, columns=["host", "wrapper", "page", "texts"]).astype({"page": "Int64"})

    schema = "host string, wrapper string"
    text = F.coalesce(F.col(f"`{page}`").cast("string"), F.lit(""))
    found = pages.select(host.alias("host"), text.alias("page")).mapInPandas(
        partial, f"{schema}, page bigint, texts array<struct<slot: bigint, text: bigint>>"
    )
    found = checkpointed(found)
    parts = found.where("wrapper is not null").select("host", "wrapper")
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(lambda rows: _merged(rows), schema)
    whole = some.groupBy("host").applyInPandas(lambda rows: _merged(rows), schema)
    return whole.join(_site_texts(found.where("page is not null")), "host", "left")


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` without its column ``page`` but with ``text`` and ``n_chars``, the main text of each whole page.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by newlines in page order. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out, and so is text that most pages of the host have in the same place.
    Null, empty and textless pages give an empty text. Pages without a host share
    one wrapper, and copies of a page count as one. Texts may be of any length.
    Columns with the new names are replaced.
    """
    wrappers = checkpointed(infer_wrappers(pages, host_of(F.col(f"`{url}`")), page).withColumnRenamed("host", "page host"))
    if (wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= SENT_CHARS:
        wrappers = F.broadcast(wrappers)
    keep = [c for c in pages.columns if c not in (page, "text", "n_chars")]
    source = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{page}`").cast("string").alias("page source"), host_of(F.col(f"`{url}`")).alias("page host"))
    joined = source.join(wrappers, "page host")
    schema = StructType([pages.schema[c] for c in keep] + [StructField("text", StringType()), StructField("n_chars", LongType())])

    def extract(batches: Iterator) -> Iterator:
        known: dict[str, tuple[dict[str, str], dict[int, int]]] = {}
        for batch in batches:
            texts = []
            for host, source, wrapper, site in zip(*(batch.column(c).to_pylist() for c in ("page host", "page source", "wrapper", "site")), strict=True):
                if host not in known:
                    if len(known) > 10_000:
                        known.clear()
                    known[host] = slot_roles(json.loads(wrapper)), dict(site or ())
                texts.append(main_text(source or "", *known[host]))
            columns = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return joined.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
