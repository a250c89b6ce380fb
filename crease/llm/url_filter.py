"""URL filtering with all glob rules matched at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import map_with_ids, LOWER, UPPER


class Rule(NamedTuple):
    """``glob`` is matched against ``.host/path``: ``*`` is any run without a slash,
    ``**`` any run at all, ``?`` one character but a slash."""
    name: str
    glob: str
    verdict: str


def site_rule(name: str, verdict: str) -> Rule:
    """``example.org/en`` as a rule for that host, its subdomains and paths that start so."""
    return Rule(name, f"*.{name}**", verdict)


# Words in host names that mark junk: gambling, pills, adult content, ad trackers, link farms.
JUNK_HOSTS = tuple(Rule(f"junk:{word}", f"*{word}*/**", "block") for word in (
    "adult-", "ads-track", "casino", "cheap-pills", "free-bets", "porn", "spam-farm", "viagra"))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class GlobAutomaton:
    """Shift-And over many globs: one bit per character of a glob, in 64-bit words.

    A glob takes a start bit and then one bit for each character it must read.
    Reading a byte moves each set bit on where the next position accepts the
    byte; a star lets the bit before it stay. All texts of a batch advance together.
    """

    def __init__(self, globs: Sequence[str]):
        step, stay, start, final, bit = [], [], [], [], 0
        for glob in globs:
            start.append(bit)
            raw, at = glob.encode(), 0
            while at < len(raw):
                if raw[at:at + 1] == b"*":
                    across = raw[at:at + 2] == b"**"
                    stay.append((bit, across))
                    at += 1 + across
                    continue
                bit += 1
                step.append((bit, raw[at]))
                at += 1
            final.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        no_slash = np.arange(256) != ord("/")
        for at, char in step:
            accepts = no_slash if char == ord("?") else np.arange(256) == char
            self._set(self.step, accepts, at)
        for at, across in stay:
            self._set(self.stay, np.full(256, True) if across else no_slash, at)
        self.start = np.zeros((1, self.words), np.uint64)
        for at in start:
            self._set(self.start, slice(None), at)
        self.final = np.array(final, np.int64)

    @staticmethod
    def _set(masks: np.ndarray, rows, bit: int) -> None:
        masks[rows, bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text and a column per glob: whether the glob matches the whole text."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        ends = np.cumsum(lengths)
        chars = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        state = np.repeat(self.start, len(texts), axis=0)
        for at in range(int(lengths[0]) if len(texts) else 0):
            live = int(np.searchsorted(-lengths, -at, side="left"))  # texts longer than at
            read = chars[ends[:live] - lengths[:live] + at]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[read]) | (now & self.stay[read])
        found = np.zeros((len(texts), len(self.final)), bool)
        found[order] = (state[:, self.final // 64] >> (self.final % 64).astype(np.uint64)) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, site_rules: Sequence[Rule], other_rules: Sequence[Rule] = JUNK_HOSTS,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    The longest matching site rule decides. Without one, a matching other rule
    decides (the first in order), and URLs that nothing matches are allowed.
    Returns the id, host, path, rule (the site rule or null), verdict and
    matched (the name of whichever rule decided). A null URL or one without
    ``://`` has an empty host and path and is allowed.
    """
    rules = sorted(site_rules, key=lambda r: (-len(r.name), r.name)) + list(other_rules)
    names = np.array([r.name for r in rules] + [None], object)
    sites = np.array([r.name for r in rules[:len(site_rules)]] + [None] * (len(other_rules) + 1), object)
    verdicts = np.array([r.verdict for r in rules] + ["allow"], object)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton([r.glob for r in rules])
        for batch in batches:
            urls = [f".{host}{path}".encode() for host, path in zip(batch["host"], batch["path"])]
            found = automaton.matches(urls)
            first = np.where(found.any(axis=1), found.argmax(axis=1), len(rules))
            yield batch.assign(rule=sites[first], verdict=verdicts[first], matched=names[first])

    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    return map_with_ids(
        parts, judge, "host string, path string, rule string, verdict string, matched string", id_col)
