"""URL filters: all wildcard rules run at once as one bit-parallel automaton.

Each rule is a row of states, one bit per state, packed into words of 64 bits. Reading a byte
shifts every state onward where the byte fits (Shift-And) and keeps those that stand on a
wildcard. All rules advance together over each canonical URL, and all URLs of a batch together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidemill.llm.words import text_bytes


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with all its subdomains, below a path."""

    host: str
    path: str
    allow: bool

    def name(self) -> str:
        return self.host + self.path

    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


@dataclass
class Automaton:
    """Bits per byte value: states entered on it and states kept on it; and where rules begin and end."""

    enter: np.ndarray
    keep: np.ndarray
    start: np.ndarray
    rule_end: np.ndarray


def compile_globs(globs: list[str]) -> Automaton:
    """``*`` is any run of characters without a slash, ``**`` any run at all; the rest is literal."""
    enter, keep, start, ends = [], [], [], []
    for glob in globs:
        start.append(len(enter))
        enter.append(np.zeros(256, bool))
        keep.append(np.zeros(256, bool))
        text, i = glob.encode("utf-8"), 0
        while i < len(text):
            if text[i] == ord("*"):
                wide = text[i : i + 2] == b"**"
                keep[-1] = keep[-1] | (True if wide else np.arange(256) != ord("/"))
                i += 1 + wide
            else:
                enter.append(np.arange(256) == text[i])
                keep.append(np.zeros(256, bool))
                i += 1
        ends.append(len(enter) - 1)

    def pack(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), -(-max(bits.shape[1], 1) // 64) * 64), np.uint8)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    states = np.arange(len(enter))

    def table(rows: list[np.ndarray]) -> np.ndarray:
        return pack(np.array(rows, bool).reshape(-1, 256).T)

    return Automaton(table(enter), table(keep), pack(np.isin(states, start)[None]), np.array(ends, int))


def first_match(automaton: Automaton, texts: pa.Array) -> np.ndarray:
    """The first rule that fits each whole text, or -1."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    states = np.repeat(automaton.start, len(lengths), axis=0)
    for at in range(int(lengths.max(initial=0))):
        live = int(np.searchsorted(-lengths, -at))  # longer texts come first
        now, byte = states[:live], data[begins[:live] + at]
        onward = now << np.uint64(1)
        onward[:, 1:] |= now[:, :-1] >> np.uint64(63)
        states[:live] = (onward & automaton.enter[byte]) | (now & automaton.keep[byte])
    found = np.full(len(lengths), -1)
    for rule in reversed(range(len(automaton.rule_end))):
        end = automaton.rule_end[rule]
        found[order[(states[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1) == 1]] = rule
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: list[SiteRule], blocked: list[str], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest of ``rules`` that fits a URL decides and is named in ``rule``. Else ``rule`` is null,
    and the verdict is ``block`` if one of the globs in ``blocked`` fits ``.host/path``, ``allow`` if
    not. A null or empty URL is allowed. Columns of these four names are replaced; others stay.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name()))
    automaton = compile_globs([r.glob() for r in ranked] + blocked)

    @F.arrow_udf(IntegerType())
    def match(canonical: pa.Array) -> pa.Array:
        return pa.array(first_match(automaton, canonical).astype(np.int32))

    host, path = host_and_path(F.col(url_col))
    names = F.array(*(F.lit(r.name()) for r in ranked), F.lit(None).cast("string"))
    verdicts = F.array(*(F.lit("allow" if r.allow else "block") for r in ranked), *(F.lit("block") for _ in blocked), F.lit("allow"))
    found = F.when(F.col("_match") < 0, len(ranked) + len(blocked)).otherwise(F.col("_match"))
    judged = pages.withColumn("_host", host).withColumn("_path", path).withColumn("_match", match(F.concat(F.lit("."), "_host", "_path")))
    return (
        judged.withColumn("host", F.col("_host"))
        .withColumn("path", F.col("_path"))
        .withColumn("rule", F.element_at(names, F.least(found, F.lit(len(ranked))) + 1))
        .withColumn("verdict", F.element_at(verdicts, found + 1))
        .drop("_host", "_path", "_match")
    )
