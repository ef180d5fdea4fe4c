"""URL rules as wildcard patterns, all matched at once by a bit-parallel automaton.

A canonical URL is ``host + path`` with a dot before the host, so that
``.example.net/en/`` fits the host and its subdomains alike.  In a pattern ``*``
stands for any characters but a slash, ``**`` for any characters at all.  Every
character of every pattern is one bit of a state of several 64-bit words;
reading one byte advances all patterns of all URLs of a batch (Shift-And).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.llm.tables import lower_ascii

# URLs that are dropped without a rule of their own: parts of host names that betray their content.
UNWANTED = ("*adult-**", "*.porn**", "*casino**", "*free-bets**", "*.bet-**", "*pills**", "*warez**")


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, and the start of the path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Tells which of its patterns match whole byte strings."""

    def __init__(self, patterns: list[str]):
        places: list[tuple[int, int]] = []  # per bit: the byte it needs (-1: the start state), and how it repeats
        self.accept: list[int] = []
        starts = []
        for pattern in patterns:
            starts.append(len(places))
            places.append((-1, 0))
            data, at = pattern.encode(), 0
            while at < len(data):
                if data[at:at + 1] == b"*":
                    wide = data[at:at + 2] == b"**"
                    byte, repeat = places[-1]
                    places[-1] = (byte, max(repeat, 2 if wide else 1))
                    at += 1 + wide
                else:
                    places.append((data[at], 0))
                    at += 1
            self.accept.append(len(places) - 1)
        self.words = len(places) // 64 + 1
        self.start = self._mask(starts)
        self.step = np.stack([self._mask([i for i, (b, _) in enumerate(places) if b == byte]) for byte in range(256)])
        self.stay = np.stack([self._mask([i for i, (_, r) in enumerate(places) if r == 2 or r == 1 and byte != 0x2F])
                              for byte in range(256)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, dtype=np.uint64)
        for bit in bits:
            out[bit // 64] |= np.uint64(1 << bit % 64)
        return out

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """[text, pattern] booleans; texts of similar length are read side by side."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        buffer = np.frombuffer(b"".join(texts) + b"\0", dtype=np.uint8)
        begins = np.concatenate(([0], np.cumsum(sizes)))[:-1][order]
        state = np.tile(self.start, (len(texts), 1))
        sorted_sizes = sizes[order]
        for at in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sorted_sizes, -at, side="left"))
            byte = buffer[begins[:live] + at]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.step[byte] | now & self.stay[byte]
        out = np.empty((len(texts), len(self.accept)), dtype=bool)
        for i, bit in enumerate(self.accept):
            out[order, i] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) == 1
        return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule], unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url; more columns are ignored).

    The rule with the longest name that fits decides; among equally long ones the
    first.  A URL without a rule is blocked if its host fits an unwanted pattern
    and allowed otherwise, as is a NULL URL or one without ``://``.
    """
    patterns = [r.pattern for r in rules] + list(unwanted)
    ranked = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    automata: list[GlobAutomaton] = []

    @F.pandas_udf("rule string, verdict string")
    def decide(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        if not automata:
            automata.append(GlobAutomaton(patterns))
        texts = [f".{h}{p}".encode("utf-8", "surrogatepass") for h, p in zip(host, path)]
        fits = automata[0].matches(texts)
        chosen = np.full(len(texts), -1)
        for i in reversed(ranked):
            chosen[fits[:, i]] = i
        unfit = fits[:, len(rules):].any(axis=1)
        return pd.DataFrame({
            "rule": [rules[i].name if i >= 0 else None for i in chosen],
            "verdict": [rules[i].verdict if i >= 0 else "block" if bad else "allow" for i, bad in zip(chosen, unfit)]})

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.withColumn("found", decide("host", "path")).select("page_id", "host", "path", "found.rule", "found.verdict")
