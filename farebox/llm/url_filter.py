"""URL allow and block lists run as one bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.text}**"


SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

# Hosts and paths of kinds that no corpus wants; they decide where no site rule fits.
UNWANTED_GLOBS = (
    "*casino*/**", "*poker*/**", "*pills*/**", "*bets*/**", "*spam*/**", "*ads-*/**",
    "*/login**", "**/wp-admin/**",
)


class GlobAutomaton:
    """Shift-And over several 64-bit words: one state bit for each character of each glob.

    ``*`` stands for any run of characters other than ``/``, ``**`` for any run at all.
    Each glob starts with a bit that is set before the first character.  A wildcard keeps the
    bit before it alive; all other bits advance when the character read allows it.
    """

    def __init__(self, globs: list[str]):
        steps: list[tuple[int, bytes]] = []
        stays: list[tuple[int, bool]] = []
        starts, ends, size = [], [], 0
        for glob in globs:
            starts.append(size)
            rest = glob.encode("utf-8")
            while rest:
                if rest.startswith(b"*"):
                    crosses = rest.startswith(b"**")
                    stays.append((size, crosses))
                    rest = rest[2 if crosses else 1:]
                else:
                    size += 1
                    steps.append((size, rest[:1]))
                    rest = rest[1:]
            ends.append(size)
            size += 1
        self.words = max(1, -(-size // 64))
        self.advance = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for at, char in steps:
            self.advance[char[0], at // 64] |= np.uint64(1 << at % 64)
        for at, crosses in stays:
            self.stay[:, at // 64] |= np.uint64(1 << at % 64)
            if not crosses:
                self.stay[ord("/"), at // 64] &= ~np.uint64(1 << at % 64)
        for at in starts:
            self.start[at // 64] |= np.uint64(1 << at % 64)
        self.ends = np.array(ends, np.int64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A boolean for each text (row) and glob (column)."""
        lengths = np.array([len(text) for text in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        offsets = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)[order]
        chars = np.frombuffer(b"".join(texts), np.uint8)
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        state = np.tile(self.start, (len(texts), 1))
        for at, rows in enumerate(live):
            char = chars[offsets[:rows] + at]
            now = state[:rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:rows] = (moved & self.advance[char]) | (now & self.stay[char])
        found = np.empty((len(texts), len(self.ends)), bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)
                        & np.uint64(1)).astype(bool)
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES,
               unwanted: tuple[str, ...] = UNWANTED_GLOBS, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Allow or block every URL.

    The longest site rule that fits decides and is named in ``rule``.  Where none fits,
    ``rule`` is null and the URL is blocked if an unwanted glob matches it.  A null URL, or
    one without ``://``, has an empty host and path, fits nothing and is allowed.  Repeated
    pages are each judged.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.text))
    automaton = GlobAutomaton([rule.glob for rule in ranked] + [f".{g}" if g[0] != "*" else g
                                                                for g in unwanted])
    split = pages.select(F.col(id_column).alias("page_id"),
                         url_host(F.col(url_column)).alias("host"),
                         url_path(F.col(url_column)).alias("path"))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([rule.text for rule in ranked] + [None], object)
        verdicts = np.array([rule.verdict for rule in ranked], object)
        for batch in batches:
            # The leading dot lets one glob cover a host and its subdomains.
            found = automaton.matches([f".{host}{path}".encode("utf-8", "replace")
                                       for host, path in zip(batch["host"], batch["path"])])
            by_rule = found[:, :len(ranked)]
            fits = by_rule.any(axis=1)
            first = np.where(fits, by_rule.argmax(axis=1) if len(ranked) else 0, len(ranked))
            verdict = np.where(found[:, len(ranked):].any(axis=1), "block", "allow").astype(object)
            verdict[fits] = verdicts[first[fits]]
            yield batch.assign(rule=names[first], verdict=verdict)

    schema = f"page_id {split.schema['page_id'].dataType.simpleString()}, host string, " \
             "path string, rule string, verdict string"
    return split.mapInPandas(judged, schema)
