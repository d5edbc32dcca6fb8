"""Web archives: captures in WARC files, with an index in the order of URLs and times.

Each task writes its captures to archives of its own. A payload that another capture holds already becomes a
revisit record, which names that capture instead of repeating it. The index of an archive is sorted where it is
written; these runs are cut into ranges of keys, and every range is merged by a loser tree. So the whole index is in
order, and the history of a page, all its captures by time, stands together.
"""

from __future__ import annotations

import gzip
import math
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.shared import look_up, shared_folder, stored

LEAST_REPEATED = 100  # bytes of a payload from which a copy becomes a revisit
ARCHIVE_BYTES = 1 << 30
RUN_ROWS = 200_000  # captures in an archive at most, since their index is sorted in memory
MERGED_ROWS = 200_000  # captures in a range of the merged index, about

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "url_key string, captured timestamp, capture_id string, record_type string, payload_digest string, payload_bytes long, "
    "refers_to string, archive string, position long, length long"
)
IN_ORDER = ["url_key", "captured", "archive", "position"]


def file_system(path: str) -> tuple[FileSystem, str]:
    """The storage that a path or URI lies in, and its path there."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def url_key(url: str | None) -> str:
    """A URL as a sort key: host labels from the last to the first, then path and query, without scheme, ``www.``,
    user, fragment or case. URLs that can't be parsed are their own key in lower case; null is empty."""
    url = (url or "").strip().lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    labels = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    query = "&".join(sorted(parts.query.split("&")))
    return f"{labels}{f':{port}' if port and port not in (80, 443) else ''}){parts.path or '/'}{f'?{query}' if query else ''}"


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A record as a gzip member; headers without a value are left out."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode("utf-8") + block + b"\r\n\r\n", 4, mtime=0)


def capture_record(row) -> bytes:
    """The response or revisit record of a capture."""
    payload = (row.payload or "").encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = pd.notna(row.refers_to)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:capture:{quote(row.capture_id, safe='')}>",
        "WARC-Date": row.warc_date,
        "WARC-Target-URI": None if row.url is None else quote(row.url.strip(), safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "WARC-Refers-To": f"<urn:capture:{quote(row.refers_to, safe='')}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    return warc_record(headers, http if revisit else http + payload)


def _with_first_copies(captures: DataFrame) -> DataFrame:
    """Captures with ``refers_to``: of equal payloads that aren't short, the smallest id, null for that one itself."""
    order = F.col("capture_order")
    small = captures.select("capture_key", "capture_order", "capture_id", "payload_digest", F.octet_length("payload").alias("size"))
    small = stored(small.where(F.col("size") >= LEAST_REPEATED), "payload-digests")
    first = small.groupBy("payload_digest").agg(F.min(order).alias("first"), F.min_by("capture_id", order).alias("refers_to"), F.count("*").alias("n"))
    copies = small.join(first.where("n > 1"), "payload_digest").where(order != F.col("first"))
    copies = stored(copies.select("capture_key", "refers_to").dropDuplicates(["capture_key"]), "revisits")
    return look_up(captures, copies, "capture_key")


def write_archives(pages: DataFrame, folder: str, page_id: str, url: str, captured: str, payload: str) -> DataFrame:
    """Write a record for every row to ``folder`` and return the index, a sorted run for each archive.

    A null payload is empty, a null time is 1970. Rows that repeat an id are captures of their own. ``folder`` must be
    storage that all executors reach. A task that is run again writes new files; the index names only those that count.
    """
    rows = pages.select(
        F.col(page_id).alias("capture_order"), F.col(page_id).cast("string").alias("capture_id"), F.col(url).alias("url"),
        F.coalesce(F.col(captured), F.timestamp_seconds(F.lit(0))).alias("captured"), F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).na.fill("", ["capture_id"])
    utc = F.to_utc_timestamp("captured", F.current_timezone())
    rows = rows.withColumn("warc_date", F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    rows = rows.withColumn("capture_key", F.concat_ws(":", "payload_digest", "capture_id"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        archive, name, run = None, "", []

        def finished() -> pd.DataFrame:
            archive.close()
            columns = [column.split()[0] for column in INDEX.split(", ")]
            return pd.DataFrame(run, columns=columns).sort_values(IN_ORDER)

        for batch in batches:
            for row in batch.itertuples():
                if archive is None:
                    name = f"captures-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    archive, run = store.open_output_stream(f"{root}/{name}", compression=None), []
                    archive.write(warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                                               "WARC-Date": row.warc_date, "WARC-Filename": name}, b""))
                record, position = capture_record(row), archive.tell()
                archive.write(record)
                kind = "revisit" if pd.notna(row.refers_to) else "response"
                run.append((url_key(row.url), row.captured, row.capture_id, kind, row.payload_digest, len(row.payload.encode("utf-8")),
                            row.refers_to, name, position, len(record)))
                if position >= ARCHIVE_BYTES or len(run) >= RUN_ROWS:
                    yield finished()
                    archive = None
        if archive is not None:
            yield finished()

    return stored(_with_first_copies(rows).mapInPandas(written, INDEX), "capture-runs")


def merge_sorted(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """(run, place) of all entries of sorted runs in order, by a tree in which each match remembers its loser."""
    k = len(runs)
    ended = (1,)
    heads = [(0, run[0]) if run else ended for run in runs]
    places, losers, winners = [0] * k, [0] * k, [0] * k + list(range(k))
    for match in range(k - 1, 0, -1):
        one, other = winners[2 * match], winners[2 * match + 1]
        winners[match], losers[match] = (one, other) if heads[one] <= heads[other] else (other, one)
    winner = winners[1]
    while heads[winner] is not ended:
        yield winner, places[winner]
        places[winner] += 1
        heads[winner] = (0, runs[winner][places[winner]]) if places[winner] < len(runs[winner]) else ended
        match = (winner + k) // 2
        while match:
            if heads[losers[match]] < heads[winner]:
                winner, losers[match] = losers[match], winner
            match //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """The index of all archives by URL key and time; ``place`` rises in that order across all partitions."""

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            parts = [part.sort_values("position") for _, part in pd.concat(held).groupby("archive")]
            parts = [part.sort_values(IN_ORDER, kind="stable") for part in parts]  # a shuffle may have mixed up a run's pieces
            keys = [list(zip(*(part[name] for name in IN_ORDER), strict=True)) for part in parts]
            starts = [sum(map(len, keys[:run])) for run in range(len(keys))]
            found = pd.concat(parts).iloc[[starts[run] + place for run, place in merge_sorted(keys)]]
            yield found.assign(place=(TaskContext.get().partitionId() << 32) + np.arange(len(found)))

    ranges = max(1, math.ceil(runs.count() / MERGED_ROWS))
    return stored(runs.repartitionByRange(ranges, *IN_ORDER).mapInPandas(merged, f"{INDEX}, place long"), "capture-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """(capture_id, record_type, refers_to, payload_bytes, payload_digest, payload) of the indexed records, read from
    their archives. A revisit has no payload of its own; size and digest are those of the full one all the same."""

    def parsed(record: bytes) -> tuple:
        head, block = gzip.decompress(record)[:-4].split(b"\r\n\r\n", 1)
        http, payload = block.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for part in (http, head) for line in part.decode("utf-8").split("\r\n")[1:])
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        one, first = (unquote(fields[name][13:-1]) if name in fields else None for name in ("WARC-Record-ID", "WARC-Refers-To"))
        kept = None if first is not None else payload
        return one, fields["WARC-Type"], first, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), kept

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_system(folder)
        name, archive = None, None
        for batch in batches:
            found = []
            for row in batch.itertuples():
                if row.archive != name:
                    name, archive = row.archive, store.open_input_file(f"{root}/{row.archive}")
                archive.seek(row.position)
                found.append(parsed(archive.read(row.length)))
            yield pd.DataFrame(found, columns=["capture_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    in_place = index.select("archive", "position", "length").repartition("archive").sortWithinPartitions("archive", "position")
    kinds = "capture_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return in_place.mapInPandas(read, kinds)


def archive_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", captured: str = "captured", payload: str = "html") -> tuple[DataFrame, str]:
    """Write ``pages`` to archives in a new shared folder; returns their merged index and the folder."""
    folder = shared_folder(pages.sparkSession, "web-archives")
    return merge_runs(write_archives(pages, folder, page_id, url, captured, payload)), folder
