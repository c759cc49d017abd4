"""URL filters: all glob rules simulated at once in bit masks.

Every pattern owns a row of bits, one per state "so many letters matched". A
character moves the states whose next letter it is and holds those that stand
on a wildcard, for all patterns and a whole batch of URLs in a few operations
on 64-bit words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventide.session import ship_package

# (verdict, host, path): holds for the host, its subdomains and all paths below.
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
              ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

# Blocked where no site rule applies. `*` stays within host or path segment, `**` does not.
BLOCKED_GLOBS = ["*adult*/**", "*casino*/**", "*porn*/**", "*-bets*/**", "*/**/ads/**"]

UPPER_TO_LOWER = {i: i + 32 for i in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


@dataclass
class GlobSet:
    """Anchored glob patterns packed into words of 64 states."""

    start: np.ndarray   # the states before the first character
    moves: np.ndarray   # [byte] states whose next letter is this byte
    holds: np.ndarray   # [byte] states on a wildcard that takes this byte
    finals: list[int]   # the last state of each pattern

    @classmethod
    def of(cls, patterns: list[str]) -> GlobSet:
        bits = sum(len(p.replace("*", "").encode()) + 1 for p in patterns)
        words = max(1, -(-bits // 64))
        start, moves, holds = np.zeros(words, np.uint64), np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)

        def put(masks: np.ndarray, at: int) -> None:
            masks[..., at // 64] |= np.uint64(1 << at % 64)

        at, finals = 0, []
        for pattern in patterns:
            put(start, at)
            raw = pattern.encode()
            for i, byte in enumerate(raw):
                if byte != ord("*"):
                    put(moves[byte], at)
                    at += 1
                elif raw[i + 1:i + 2] != b"*":  # the last star of a run decides
                    taken = np.ones(256, bool)
                    taken[ord("/")] = raw[i - 1:i] == b"*"
                    holds[taken, at // 64] |= np.uint64(1 << at % 64)
            finals.append(at)
            at += 1
        return cls(start, moves, holds, finals)

    def matches(self, texts: list[str]) -> np.ndarray:
        """A truth value for each text and pattern."""
        raw = [t.encode() for t in texts]
        lengths = np.array([len(r) for r in raw], np.int64)
        order = np.argsort(-lengths, kind="stable")
        joined = np.frombuffer(b"".join(raw), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self.start, (len(raw), 1))
        ends = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for place, active in enumerate(ends):  # texts longer than ``place`` come first
            byte, now = joined[begins[:active] + place], states[:active]
            going = now & self.moves[byte]
            moved = going << np.uint64(1)
            moved[:, 1:] |= going[:, :-1] >> np.uint64(63)
            states[:active] = moved | (now & self.holds[byte])
        out = np.empty((len(raw), len(self.finals)), bool)
        for k, at in enumerate(self.finals):
            out[order, k] = (states[:, at // 64] >> np.uint64(at % 64)) & np.uint64(1) > 0
        return out


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = SITE_RULES,
               blocked: list[str] = BLOCKED_GLOBS) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page.

    The longest site rule that fits decides. Without one, ``rule`` is null and
    a match of ``blocked`` blocks; all else is allowed, a null URL or one
    without ``://`` too. Repeated pages are judged alike, other columns are not read.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    globs = [f"{sub}{host}{path}**" for _, host, path in ranked for sub in ("", "*.")] + blocked

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobSet.of(globs)
        for batch in batches:
            parts = [split_url(u) for u in batch["url"]]
            hits = automaton.matches([host + path for host, path in parts])
            site = hits[:, :2 * len(ranked)].reshape(len(parts), len(ranked), 2).any(axis=2)
            first = np.where(site.any(axis=1), site.argmax(axis=1), -1) if ranked else np.full(len(parts), -1)
            other = np.where(hits[:, 2 * len(ranked):].any(axis=1), "block", "allow")
            yield pd.DataFrame({
                "page_id": batch["page_id"], "host": [h for h, _ in parts], "path": [p for _, p in parts],
                "rule": [ranked[k][1] + ranked[k][2] if k >= 0 else None for k in first],
                "verdict": [ranked[k][0] if k >= 0 else v for k, v in zip(first, other)]})

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url").mapInPandas(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The filter verdict for every crawled page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
