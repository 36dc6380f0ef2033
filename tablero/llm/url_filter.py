"""URL filtering against a memory-mapped, sorted array of rule digests."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.storage import shared_folder

VERDICTS = ("allow", "block")


def rule_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """Rules as the bytes of a digest file.

    A rule is a verdict, ``allow`` or ``block``, and a host with a path, such as
    ``example.com/en/``.  Layout, all little-endian: the number of rules; then, in order of
    the rule strings' 64-bit hashes, all hashes, ends of strings, lengths of hosts and
    verdicts; then the strings.  Of rules for one string, the last one counts.
    """
    texts = {text.encode(): VERDICTS.index(verdict) for verdict, text in rules}
    order = sorted(texts, key=lambda t: (xxhash.xxh64_intdigest(t), t))
    columns = (
        np.array([len(order)], "<u8"),
        np.array([xxhash.xxh64_intdigest(t) for t in order], "<u8"),
        np.cumsum([len(t) for t in order], dtype="<u8"),
        np.array([t.find(b"/") if b"/" in t else len(t) for t in order], "<u8"),
        np.array([texts[t] for t in order], "<u8"),
    )
    return b"".join(c.tobytes() for c in columns) + b"".join(order)


class RuleSet:
    """A digest file mapped into memory, so that a machine's tasks share its pages."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, "<u8", 1)[0])
        if n:
            columns = np.memmap(path, "<u8", "r", offset=8, shape=(4, n))
            self.keys, self.ends, self.hosts, self.verdicts = columns
            self.strings = np.memmap(path, np.uint8, "r", offset=8 + 32 * n)
            starts = np.concatenate([[0], self.ends[:-1]]).astype("<u8")
            shapes = np.unique(np.stack([self.hosts, self.ends - starts - self.hosts], axis=1), axis=0)
            #: Host and path lengths that rules have: the longest rule first, of equal ones that with the longer host.
            self.shapes = sorted(map(tuple, shapes.tolist()), key=lambda s: (s[0] + s[1], s[0]), reverse=True)
        else:
            self.shapes = []

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The number of the rule that each text is, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        found = np.full(len(texts), -1)
        at = np.searchsorted(self.keys, digests)
        for i in np.flatnonzero(at < len(self.keys)):
            k = at[i]
            while k < len(self.keys) and self.keys[k] == digests[i]:  # strings may share a hash
                if self.text(k) == texts[i]:
                    found[i] = k
                    break
                k += 1
        return found

    def text(self, k: int) -> bytes:
        return self.strings[int(self.ends[k - 1]) if k else 0 : int(self.ends[k])].tobytes()

    def judge(self, hosts: list[bytes], paths: list[bytes]) -> np.ndarray:
        """The number of the longest rule that fits each URL, or -1."""
        best = np.full(len(hosts), -1)
        for host_size, path_size in self.shapes:
            rows, texts = [], []
            for i in np.flatnonzero(best < 0):
                above = len(hosts[i]) - host_size  # characters of a subdomain, its dot included
                if len(paths[i]) >= path_size and (above == 0 or above > 0 and hosts[i][above - 1 : above] == b"."):
                    rows.append(i)
                    texts.append(hosts[i][above:] + paths[i][:path_size])
            if rows:
                best[rows] = self.find(texts)
        return best


@cache
def mapped(name: str) -> RuleSet:
    return RuleSet(SparkFiles.get(name))


def host_and_path(url: str | None) -> tuple[str, str]:
    """What follows the first ``://``, cut at the first ``?`` or ``#``, as lower-case host and path.

    Only A-Z are lower-cased.  A missing url, or one without ``://``, has neither.
    """
    rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Hand the digest file of ``rules`` to all executors, later ones included; returns its name.

    The file is written to the shared folder, from where each machine fetches it once.
    """
    path = f"{shared_folder(spark)}.rules"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(rule_file(rules)))
    out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def url_verdict(url: Column | str, rules_name: str, default: str = "allow") -> Column:
    """``host, path, rule, verdict`` of a url column.

    A rule fits its host and all subdomains of it where the url's path starts with the
    rule's; the longest one decides.  Without one, ``rule`` is null and the verdict is
    ``default``.
    """

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        rules = mapped(rules_name)
        parts = [host_and_path(u) for u in urls.to_pylist()]
        best = rules.judge([h.encode() for h, _ in parts], [p.encode() for _, p in parts])
        columns = [
            [h for h, _ in parts],
            [p for _, p in parts],
            [rules.text(k).decode() if k >= 0 else None for k in best],
            [VERDICTS[int(rules.verdicts[k])] if k >= 0 else default for k in best],
        ]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "verdict"])

    return judge(url)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    Repeated rows stay; ids may be null; other columns aren't read.
    """
    name = share_rules(pages.sparkSession, rules)
    return pages.select("page_id", url_verdict("url", name, default).alias("judged")).select("page_id", "judged.*")
