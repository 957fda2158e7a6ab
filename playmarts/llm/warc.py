"""Web archives (WARC): records, a normaliser for whole-file gzip streams, and random access.

Archives are often compressed as one gzip stream, which can only be read from its
start. The normaliser inflates such a stream once, compresses every record again
as a gzip member of its own, and writes an index of their offsets beside the new
archive, after which any record can be read by itself.

Both work a piece at a time, so neither an archive nor a record need fit in memory.
A new archive has a name of its own, and only those that a finished task reports
are in the result; what an executor wrote before it was lost is never read. Folders
are URIs that every executor reaches, by any file system pyarrow knows.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyarrow.json import read_json
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmarts.llm.common import ship, slices, stored

PIECE = 1 << 16
GZIP = 31
#: Shorter payloads are stored again rather than referred to.
REVISIT_LEAST_BYTES = 100
RECORD_BYTES_AT_ONCE = 8 << 20
ARCHIVES = "source string, archive string, index string, records long, bytes long"
ENTRIES = "archive string, offset long, length long"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string,"
           " payload_length long, payload binary")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def with_revisits(pages: DataFrame, id_col: str, payload: Column) -> DataFrame:
    """``pages`` with its payload's bytes, digest and, if an earlier page has the same, ``refers_to``.

    Of equal payloads of at least 100 bytes the one with the smallest id is stored,
    and the others refer to it. A NULL payload is empty.
    """
    body = F.coalesce(payload, F.lit("")).cast("string")
    known = pages.withColumns({"payload": body, "payload_length": F.octet_length(body).cast("long"),
                               "payload_digest": F.sha2(body.cast("binary"), 256)})
    first = (known.where(F.col("payload_length") >= REVISIT_LEAST_BYTES)
             .groupBy(F.col("payload_digest").alias("digest")).agg(F.min(id_col).alias("first"), F.max(id_col).alias("last"))
             .where("first <> last").select("digest", "first"))
    return (known.join(first, F.col("payload_digest") == F.col("digest"), "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col(id_col), F.col("first"))).drop("digest", "first"))


def record_text(record_id: Column, target_uri: Column, refers_to: Column, payload: Column, length: Column,
                digest: Column) -> Column:
    """A WARC record as text: a response with its payload, or a revisit without when ``refers_to`` is given."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    revisit = refers_to.isNotNull()
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), payload))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace(target_uri, r"[\x00-\x20]", "%20")),
        line("WARC-Refers-To", F.concat(F.lit("<"), refers_to, F.lit(">"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("X-Payload-Length", length.cast("string")), line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n\r\n"))


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


class Inflated:
    """The bytes of a gzip stream of any number of members, read in pieces."""

    def __init__(self, stream):
        self.stream, self.inflater, self.rest, self.buffer, self.begun = stream, zlib.decompressobj(GZIP), b"", b"", False

    def more(self) -> bool:
        """Inflate another piece; False at the end."""
        while True:
            data = self.rest or self.stream.read(PIECE)
            if not data:
                if not self.inflater.eof and self.begun:
                    raise EOFError("the gzip stream is cut off")
                return False
            self.begun = True
            if self.inflater.eof:
                data = data.lstrip(b"\0")
                if not data:
                    self.rest = b""
                    continue
                self.inflater = zlib.decompressobj(GZIP)
            piece = self.inflater.decompress(data, PIECE)
            self.rest = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
            if piece:
                self.buffer += piece
                return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; empty at the end of the stream."""
        looked = 0
        while (found := self.buffer.find(mark, looked)) < 0:
            looked = max(0, len(self.buffer) - len(mark) + 1)
            if not self.more():
                if self.buffer.strip():
                    raise EOFError("the archive ends within a record's header")
                return b""
        end = found + len(mark)
        out, self.buffer = self.buffer[:end], self.buffer[end:]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes."""
        while size:
            if not self.buffer and not self.more():
                raise EOFError("the archive ends within a record")
            out, self.buffer = self.buffer[:size], self.buffer[size:]
            size -= len(out)
            yield out


def fields_of(header: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (x.partition(b":") for x in header.split(b"\r\n")[1:])
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in lines if k}


def members(stream) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Each record's header fields and, to be read before the next record, its own gzip member in pieces."""
    source = Inflated(stream)
    while header := source.until(b"\r\n\r\n"):
        header = header.lstrip(b"\r\n")
        fields = fields_of(header)

        def member(header=header, size=int(fields["content-length"])):
            deflater = zlib.compressobj(6, zlib.DEFLATED, GZIP)
            yield deflater.compress(header)
            for piece in source.pieces(size + 4):  # two line ends follow every block
                yield deflater.compress(piece)
            yield deflater.flush()

        yield fields, member()


def normalise(source: str, folder: str) -> tuple[str, str, int, int]:
    """Rewrite one archive into ``folder``: the new archive, its index, its records and its bytes."""
    name = re.sub(r"(\.warc|\.txt)?\.gz$", "", source.rpartition("/")[2])
    archive = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}.warc.gz"
    index, records, offset = f"{archive}.index", 0, 0
    (read_from, source_path), (write_to, path) = opened(source), opened(archive)
    write_to.create_dir(path.rpartition("/")[0], recursive=True)
    with (read_from.open_input_stream(source_path, compression=None) as stream,
          write_to.open_output_stream(path, compression=None) as out,
          write_to.open_output_stream(f"{path}.index", compression=None) as entries):
        for fields, member in members(stream):
            begin = offset
            for piece in member:
                out.write(piece)
                offset += len(piece)
            entry = {"offset": begin, "length": offset - begin, "record_id": fields.get("warc-record-id")}
            entries.write(json.dumps(entry).encode() + b"\n")
            records += 1
    return archive, index, records, offset


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the gzip archives named by column ``path``; one row per new archive with its index file."""
    ship()

    def run(batches):
        for batch in batches:
            for source in batch.column("path").to_pylist():
                row = (source, *normalise(source, folder))
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["source", "archive", "index", "records", "bytes"])

    return stored(archives.where("path is not null").select("path").mapInArrow(run, ARCHIVES))


def read_index(archives: DataFrame) -> DataFrame:
    """Where every record of normalised archives lies."""
    ship()

    def run(batches):
        for batch in batches:
            for archive, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
                files, path = opened(index)
                with files.open_input_file(path) as file:
                    entries = read_json(file) if file.size() else pa.table({"offset": [], "length": []})
                entries = entries.select(["offset", "length"]).cast(pa.schema([("offset", pa.int64()), ("length", pa.int64())]))
                for part in entries.add_column(0, "archive", pa.array([archive] * len(entries), pa.string())).to_batches():
                    yield part

    return archives.select("archive", "index").mapInArrow(run, ENTRIES)


def parsed(record: bytes) -> tuple:
    """A record's row in ``RECORDS``."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = fields_of(header)
    block = rest[: int(fields["content-length"])]
    plain = lambda name: (fields.get(name) or "").strip("<>") or None
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    digest, length = fields.get("warc-payload-digest"), fields.get("x-payload-length")
    return (plain("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), plain("warc-refers-to"),
            digest and digest.rpartition(":")[2], length and int(length), payload)


def read_records(entries: DataFrame) -> DataFrame:
    """The records at ``archive``, ``offset`` and ``length``, each read by itself."""
    schema = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_length", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema)
    ship()

    def run(batches):
        name, file = None, None
        for batch in slices(batches):
            rows, held = [], 0
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != name:
                    files, path = opened(archive)
                    name, file = archive, files.open_input_file(path)
                file.seek(offset)
                rows.append(parsed(zlib.decompress(file.read(length), GZIP)))
                held += len(rows[-1][-1])
                if held > RECORD_BYTES_AT_ONCE:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return entries.select("archive", "offset", "length").mapInArrow(run, RECORDS)
