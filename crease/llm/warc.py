"""WARC archives: a writer that revisits repeated payloads and a reader that survives damage."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALTS = 16
GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
ROWS = ("file string, offset long, length long, kind string, reason string, page_id long, url string, "
        "record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def mark_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``payload`` (the html in UTF-8, null: empty), and ``refers_to``: the largest
    page_id with the same payload, null for that page itself and for payloads under
    ``least_bytes``.

    Copies are grouped by SHA-256 and length, per salt first, and find their group over
    the same salts, so a page copied millions of times doesn't end in one task.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.unhex(F.sha2("payload", 256)).alias("same"),
        F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int").alias("salt"))
    salted = rows.where(F.length("payload") >= least_bytes).groupBy("same", "salt").agg(
        F.max("page_id").alias("newest"), F.count("*").alias("copies"))
    groups = (salted.groupBy("same").agg(F.max("newest").alias("newest"), F.sum("copies").alias("copies"),
                                         F.collect_set("salt").alias("salts"))
              .where("copies > 1").select("same", "newest", F.explode("salts").alias("salt")))
    return rows.join(groups, ["same", "salt"], "left").select(
        "page_id", "url", "payload",
        F.when(F.col("newest") != F.col("page_id"), F.col("newest")).alias("refers_to"))


def record(page_id: int | str, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """One WARC record. A revisit has no block but carries its payload's digest and length."""
    block = b"" if refers_to is not None else payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", re.sub(r"\s+", "%20", url) if url else None),
              ("WARC-Payload-Digest", f"sha1:{hashlib.sha1(payload).hexdigest()}"),
              ("X-Payload-Length", len(payload)),
              ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
              ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(block))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return VERSION + b"1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, date: str | None = None,
                   records_per_file: int = 2000) -> None:
    """Write every page as a gzip member of its own into files under ``path``, a new folder.

    Spark's text writer carries the bytes to any store it can reach. It ends each
    value with a separator, here the zero byte that a member under 16 MiB ends with
    anyway; longer members get a zero byte of padding, which gzip readers skip.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, url, payload, refers in batch.itertuples(index=False):
                squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = squeeze.compress(record(
                    page_id, url, payload, None if pd.isna(refers) else refers, date)) + squeeze.flush()
                out.append(member.removesuffix(b"\0"))
            yield pd.DataFrame({"member": out})

    # As text, since pandas turns a batch's integers into floats if one of them is null.
    marked = mark_revisits(pages, least_bytes).select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("page_id"), "url", "payload",
        F.col("refers_to").cast("string").alias("refers_to"))
    (marked.mapInPandas(members, "member binary")
     .select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


class Found(NamedTuple):
    offset: int
    end: int
    head: dict[str, str] | None
    payload: bytes | None
    reason: str | None


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The fields, block and end of the record at ``at``; ValueError if any check fails."""
    if not data.startswith(VERSION, at):
        raise ValueError("no version line")
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        raise ValueError("header without end")
    if b"\0" in data[at:stop]:
        raise ValueError("header damaged")
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdigit():
        raise ValueError("no length")
    end = stop + 4 + int(head["content-length"])
    block = data[stop + 4:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("length does not fit")
    said = head.get("warc-payload-digest", "")
    if (head.get("warc-type") == "response" and said.startswith("sha1:")
            and said[5:] != hashlib.sha1(block).hexdigest()):
        raise ValueError("digest does not fit")
    return head, block, end + 4


def unzip_member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content and end of the gzip member at ``at``; zlib checks its CRC."""
    inflate, parts = zlib.decompressobj(31), []
    while not inflate.eof:
        if at >= len(data):
            raise ValueError("member without end")
        parts.append(inflate.decompress(data[at:at + 65536]))
        at = min(at + 65536, len(data))
    return b"".join(parts), at - len(inflate.unused_data)


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive, compressed by record or plain, and the gaps between.

    After a failed check the search goes on at the next gzip member or version line
    that starts a sound record; the bytes passed over are one gap with the first
    failure as its reason.
    """
    at, gap, reason = 0, None, None
    while at < len(data):
        try:
            if data.startswith(GZIP, at):
                plain, end = unzip_member(data, at)
                head, block, stop = parse_record(plain, 0)
                if stop != len(plain):
                    raise ValueError("member with more than a record")
            else:
                head, block, end = parse_record(data, at)
        except (ValueError, zlib.error) as error:
            gap, reason = (at, str(error)) if gap is None else (gap, reason)
            ahead = [i for i in (data.find(GZIP, at + 1), data.find(VERSION, at + 1)) if i >= 0]
            at = min(ahead, default=len(data))
            continue
        if gap is not None:
            yield Found(gap, at, None, None, reason)
            gap = None
        yield Found(at, end, head, block, None)
        at = end
        while data.startswith(b"\0", at):  # padding between members
            at += 1
    if gap is not None:
        yield Found(gap, len(data), None, None, reason)


def _page(field: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", field or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row per sound record (kind ``record``) and per damaged stretch (kind ``gap``).

    Gaps have only file, offset, length and reason. A revisit's payload is null; its
    digest and length are those of the page it repeats. An archive without any sound
    record gives one gap; an empty one gives no rows.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for found in salvage(data):
                    head = found.head or {}
                    kind = head.get("warc-type")
                    rows.append((
                        file, found.offset, found.end - found.offset, "gap" if found.head is None else "record",
                        found.reason, _page(head.get("warc-record-id")), head.get("warc-target-uri"), kind,
                        _page(head.get("warc-refers-to")),
                        head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        int(head["x-payload-length"]) if head.get("x-payload-length", "").isdigit() else None,
                        found.payload if with_payload and kind == "response" else None))
                    if len(rows) == 500:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("path", "content").mapInPandas(read, ROWS))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in ROWS.split(", ")]
    out = pd.DataFrame(rows, columns=names, dtype=object)  # floats would round large ids
    return out.astype({name: "Int64" for name in ("page_id", "refers_to", "payload_bytes")})
