"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens at their edges than a training
run sees. Here each document is encoded once; the tokens' byte ranges are then
matched with the ranges of its sections, and a token that crosses an edge is
counted where it starts (or, on request, where it ends).
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.text import annotate
from postsift.sources.tables import read_table

#: How the vocabulary's makers cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# White space as the pattern's \s has it, in runs that its look-ahead could not step back through.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank by token of a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes whole texts of any kind, cut just as ``PATTERN`` cuts them."""

    def __init__(self, ranks: dict[bytes, int]):
        self._text, self._piece = (
            tiktoken.Encoding("shared", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (PATTERN, r"[\s\S]+")
        )

    def encode(self, text: str) -> list[int]:
        """The tokens of ``text``. Long white space is one piece up to its last character, which belongs to what follows."""
        tokens, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            tokens += self._text.encode_ordinary(text[at : run.start()]) + self._piece.encode_ordinary(text[run.start() : end])
            at = end
        return tokens + self._text.encode_ordinary(text[at:])


def section_ends(text: bytes) -> np.ndarray:
    """Byte offsets behind each line; a line's newline belongs to it."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute(token_bytes: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, each counted in the section that holds its first or last byte."""
    behind = np.cumsum(token_bytes)
    at = behind - token_bytes if rule == "start" else behind - 1
    return np.bincount(np.searchsorted(ends, at, "right"), minlength=len(ends))


def count_tokens(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None, rule: str = "start"
) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with ``n_tokens`` and ``sections`` of each whole text.

    ``sections`` has for each line its number of bytes and tokens; the tokens
    add up to ``n_tokens``. ``rule`` says where a token that crosses the edge of
    lines counts: where it starts or where it ends. Null and empty texts have no
    sections and no tokens. Texts may be of any length and kind; what isn't valid
    UTF-8 counts as the replacement character, three bytes long.
    """
    if rule not in ("start", "end"):
        raise ValueError("rule is start or end")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make() -> Callable[[list[bytes]], list]:
        encoder = Encoder(shared.value)
        size = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            size[rank] = len(token)

        def count(texts: list[bytes]) -> list:
            total, sizes, counts, at = [], [], [], [0]
            for raw in texts:
                text = raw.decode(errors="replace")
                raw = text.encode()
                spans = size[np.array(encoder.encode(text), np.int64)]
                ends = section_ends(raw) if raw else np.zeros(0, np.int64)
                total.append(len(spans))
                sizes.append(np.diff(ends, prepend=0))
                counts.append(attribute(spans, ends, rule) if raw else ends)
                at.append(at[-1] + len(ends))
            parts = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (sizes, counts)], ["n_bytes", "n_tokens"])
            return [pa.array(total, pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), parts)]

        return count

    fields = "n_tokens bigint, sections array<struct<n_bytes: bigint, n_tokens: bigint>>"
    return annotate(docs, text, fields, make, docs.columns if keep is None else keep)


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document: ``doc_id, line, n_bytes, n_tokens, doc_tokens``.

    The vocabulary is read from ``tokenizer_dir``, by default the folder that
    the environment variable TOKENIZER_DIR names. Documents without text give
    one row with a null line and no tokens.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    counted = count_tokens(read_table(spark, tables_dir, "documents"), ranks, keep=["doc_id"])
    lines = counted.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.posexplode_outer("sections").alias("line", "section"))
    zero = F.lit(0).cast("bigint")
    return lines.select(
        "doc_id",
        "line",
        F.coalesce("section.n_bytes", zero).alias("n_bytes"),
        F.coalesce("section.n_tokens", zero).alias("n_tokens"),
        "doc_tokens",
    )
