"""Web archives (WARC) in Zstandard form: a leading skippable frame with the
dictionary, then one frame per record. Spark writes and reads the files, so any
store it knows will do."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
# A skippable frame of no bytes. It ends each archive where a text file has its line ends.
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The dictionary is trained on the first bytes of about so many pages, drawn by hash.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 4096, 65536
LEVEL = 3
# Compressed records in one archive. Tasks write and read an archive as one row, so this bounds their memory.
ARCHIVE_BYTES = 32 << 20
# Equal payloads are dealt out over so many join keys.
SALTS = 64

RECORD = ("page_id long, target_uri string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary, archive string, offset long, problem string")


def http_block(n_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header of its page but not the payload."""
    name = lambda n: f"<urn:page:{'none' if n is None else n}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
               f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http; msgtype=response"]
    block = http_block(len(payload))
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {name(refers_to)}"]
    head = "\r\n".join(["WARC/1.1", *headers, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The fields of RECORD that a record holds; `problem` says what is wrong with it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not first.startswith("WARC/"):
        return {"problem": "no WARC version line"}
    if missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]:
        return {"problem": f"missing header {missing[0]}"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return {"problem": f"content length {length} does not fit the record"}
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    stated = fields.get("warc-payload-digest", "")
    known = re.fullmatch("sha1:([A-Z2-7]{32})", stated)
    digest = base64.b32decode(known[1]).hex() if known else None
    out = {"page_id": number("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
           "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
           "payload_bytes": int(size[1]) if size else None, "payload_digest": digest}
    if stated and not known:
        out["problem"] = f"payload digest {stated[:80]} is no SHA-1 in base32"
    if fields["warc-type"] == "revisit":
        return out
    if size and len(payload) != int(size[1]):
        return out | {"problem": f"payload has {len(payload)} bytes, its header says {int(size[1])}"}
    if digest and hashlib.sha1(payload).hexdigest() != digest:
        return out | {"problem": "payload does not match its digest"}
    return out | {"payload": payload}


def frame_end(data: memoryview, start: int) -> int:
    """The position after the Zstandard frame at `start`, found from its block headers."""
    head = data[start:start + 18]
    at = start + zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    at += 4 * zstandard.get_frame_parameters(head).has_checksum
    if at > len(data):
        raise ValueError("the archive ends within a frame")
    return at


def read_frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, record) of each frame of an archive; skippable frames are passed over."""
    view, at = memoryview(data), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic >> 4 == 0x184D2A5:
            end = at + 8 + int.from_bytes(view[at + 4:at + 8], "little")
            if at == 0 and bytes(view[:4]) == DICTIONARY_FRAME:
                content = bytes(view[8:end])
                if content[:4] == b"\x28\xb5\x2f\xfd":
                    content = reader.decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        else:
            end = frame_end(view, at)
            yield at, reader.decompressobj().decompress(view[at:end])
        at = end


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records; where samples are too few to train one, a plain header serves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return record(0, "https://", b"", None, "2026-01-01T00:00:00Z")


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 1000,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write `pages` as archives to a new folder. An archive's records take `archive_bytes` at most, or are a single one.

    Of equal payloads of at least `min_revisit_bytes` the page with the largest
    key is stored as a response; the others only refer to it. NULL payloads are
    empty and NULL keys never become a response that others refer to.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    latest = (digests.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "latest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    # A payload that many pages share, and the pages too small to refer to another, spread over many tasks.
    place = F.xxhash64("page_id", "url")
    large = F.octet_length("payload") >= min_revisit_bytes
    referred = rows.withColumn("digest", F.when(large, F.sha1("payload"))).withColumn(
        "salt", F.when(large, F.pmod(place, F.lit(SALTS))).otherwise(place))
    referred = referred.join(latest, ["digest", "salt"], "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")).alias("refers_to"))
    share = SAMPLE_PAGES / max(SAMPLE_PAGES, rows.count())
    drawn = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 20)) < share * (1 << 20)
    chosen = rows.where(drawn).select(F.substring("payload", 1, SAMPLE_BYTES).alias("sample")).limit(
        2 * SAMPLE_PAGES).collect()
    dictionary = train_dictionary([bytes(r["sample"]) for r in chosen])

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(
            level=LEVEL, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary))
        lead = DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary
        done, size = [lead], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(done)], pa.binary())})

        for batch in batches:
            for row in batch.to_struct_array():
                r = row.as_py()
                frame = writer.compress(record(r["page_id"], r["url"], r["payload"], r["refers_to"], date))
                if size and size + len(frame) > archive_bytes:
                    yield archive()
                    done, size = [lead], 0
                done.append(frame)
                size += len(frame)
        if size:
            yield archive()

    # Every row becomes a file of its own.
    (referred.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("compression", "none").option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, with the columns of RECORD.

    Records that fail a check keep what could be read and say why in
    `problem`; an archive that breaks off gives the records before the break
    and one row for it. Without `payloads` these are checked but not returned.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                        for n, kind in (field.split() for field in RECORD.split(", "))])

    def records(path: str, content: bytes) -> Iterator[dict]:
        offset = 0
        try:
            for offset, data in read_frames(content):
                yield read_record(data) | {"archive": path, "offset": offset}
        except (ValueError, zstandard.ZstdError) as error:
            yield {"archive": path, "offset": offset, "problem": f"unreadable after this record: {error}"}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in records(path.as_py(), content.as_py()):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append({n: row.get(n) for n in names})
                    size += len(row.get("payload") or b"") + 200
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(folder).select("path", "content")
            .mapInArrow(parse, RECORD))
