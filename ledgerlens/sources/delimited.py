"""Delimited text inside delivered files: decoding and tokenising on executors.

Delivered statement files are ZIP archives of ``;``-separated CSV members;
registry batches are plain CSV files.  Both arrive as rows of a binary-file
listing (``path``, ``content``).  Spark has no reader for CSV held inside a
binary column or a ZIP archive, so two small Python steps run on the
executors through ``mapInArrow``:

* listing the members of each archive with their size, encoding and header;
* splitting each loadable member into records (quoted ``;`` and line breaks
  stay inside their field; a doubled quote is a quote).

Everything after tokenising (aligning columns by header name, missing
tokens, typing, validation, rejects, de-duplication and writes) is done with
Spark expressions.  Members are decompressed as streams and records are
emitted in bounded Arrow batches, so a task holds one archive's compressed
bytes plus one output batch, never a whole decompressed member.

A member's encoding is chosen once for the whole member: UTF-8 when every
byte sequence is valid UTF-8, otherwise Latin-1 (ISO-8859-1), which accepts
any byte.  One leading byte-order mark is dropped.  Finding the encoding reads
the member to its end, which also verifies its checksum, so a damaged member
is known before any of its records are used; its siblings still load.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
DELIMITER = ";"
QUOTE = '"'
BATCH_ROWS = 8192
_CHUNK = 1 << 20

INVENTORY_SCHEMA = (
    "path string, member string, bytes long, encoding string, status string, header array<string>, "
    "names array<string>, error string"
)
RECORD_SCHEMA = (
    "source_file string, archive string, member string, row_no long, n_fields int, width int, "
    "cells array<string>, raw string"
)


#: Columns that loads add to a file's own.
ADDED_COLUMNS = {"source_file", "row_no", "supplied", "load_run", "statement_year", "statement_quarter"}


def normalize_header(name: str) -> str:
    """Header name as used for alignment: surrounding white space removed, lower case.

    A header without text is called ``unnamed``, and one that is called like
    a column that loads add gets an underscore after it.
    """
    name = name.strip().lower() or "unnamed"
    return f"{name}_" if name in ADDED_COLUMNS else name


def is_loadable_member(name: str) -> bool:
    """Top-level ``.csv`` member (case-sensitive suffix, no folder)."""
    return name.endswith(".csv") and "/" not in name


def is_zip_path(path: str) -> bool:
    return path.endswith(".zip")


def archive_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _encoding(open_stream) -> str:
    """The member's encoding; fails if the member cannot be read to its end."""
    decoder, encoding = codecs.getincrementaldecoder("utf-8")(), UTF8
    with open_stream() as raw:
        more = True
        while more:
            chunk = raw.read(_CHUNK)
            more = bool(chunk)
            if encoding == UTF8:
                try:
                    decoder.decode(chunk, final=not more)
                except UnicodeDecodeError:
                    encoding = LATIN1
    return encoding


def _text_stream(raw, encoding: str):
    codec = "utf-8-sig" if encoding == UTF8 else "latin-1"
    return io.TextIOWrapper(raw, encoding=codec, newline="")


def _reader(text, delimiter: str = DELIMITER):
    csv.field_size_limit(sys.maxsize)
    return csv.reader(text, delimiter=delimiter, quotechar=QUOTE, doublequote=True, strict=False)


def _read_header(open_stream, encoding: str, delimiter: str = DELIMITER) -> list[str] | None:
    with open_stream() as raw:
        text = _text_stream(raw, encoding)
        return next(_reader(text, delimiter), None)


def _zip_member_opener(zf: zipfile.ZipFile, name: str):
    return lambda: zf.open(name)


def _bytes_opener(content: bytes):
    return lambda: io.BytesIO(content)


class _Batcher:
    """Collects rows column-wise and flushes them as Arrow record batches."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.columns = [[] for _ in schema]

    def add(self, row) -> pa.RecordBatch | None:
        for col, value in zip(self.columns, row):
            col.append(value)
        return self.flush() if len(self.columns[0]) >= BATCH_ROWS else None

    def flush(self) -> pa.RecordBatch | None:
        if not self.columns[0]:
            return None
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(self.columns, self.schema)], schema=self.schema
        )
        self.columns = [[] for _ in self.schema]
        return batch


INVENTORY_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("bytes", pa.int64()),
        ("encoding", pa.string()),
        ("status", pa.string()),
        ("header", pa.list_(pa.string())),
        ("names", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)

RECORD_ARROW = pa.schema(
    [
        ("source_file", pa.string()),
        ("archive", pa.string()),
        ("member", pa.string()),
        ("row_no", pa.int64()),
        ("n_fields", pa.int32()),
        ("width", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("raw", pa.string()),
    ]
)


def _archive_inventory(path: str, content: bytes, delimiter: str = DELIMITER):
    """Rows describing one delivered archive and its members."""
    if not is_zip_path(path):
        yield (path, None, None, None, "skipped", None, None, None)
        return
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except Exception as exc:  # any unreadable archive is reported, not raised
        yield (path, None, None, None, "corrupt", None, None, f"{type(exc).__name__}: {exc}")
        return
    for info in infos:
        name = info.filename
        opener = _zip_member_opener(zf, name)
        try:
            encoding = _encoding(opener)
            header = _read_header(opener, encoding, delimiter) if is_loadable_member(name) else None
        except Exception as exc:  # a member that cannot be decompressed
            yield (path, name, info.file_size, None, "corrupt", None, None, f"{type(exc).__name__}: {exc}")
            continue
        status = "load" if is_loadable_member(name) else "ignored"
        yield (path, name, info.file_size, encoding, status, header, _names(header), None)


def _file_inventory(path: str, content: bytes, suffix: str, delimiter: str = DELIMITER):
    """Rows describing one delivered plain CSV file."""
    if not path.endswith(suffix):
        yield (path, None, None, None, "skipped", None, None, None)
        return
    opener = _bytes_opener(content)
    encoding = _encoding(opener)
    header = _read_header(opener, encoding, delimiter)
    yield (path, None, len(content), encoding, "load", header, _names(header), None)


def _names(header: list[str] | None) -> list[str] | None:
    return None if header is None else [normalize_header(h) for h in header]


def inventory_batches(batches: Iterator[pa.RecordBatch], plain_suffix: str | None = None,
                      delimiter: str = DELIMITER):
    """``mapInArrow`` body: (path, content) batches to inventory rows.

    With ``plain_suffix`` the files are plain CSV files, otherwise ZIP archives.
    """
    out = _Batcher(INVENTORY_ARROW)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            rows = (
                _file_inventory(path, content, plain_suffix, delimiter)
                if plain_suffix
                else _archive_inventory(path, content, delimiter)
            )
            for row in rows:
                if (ready := out.add(row)) is not None:
                    yield ready
    if (ready := out.flush()) is not None:
        yield ready


class _Lines:
    """The lines of a text, remembering those taken since the last record."""

    def __init__(self, text):
        self.text = text
        self.taken: list[str] = []

    def __iter__(self):
        return self

    def __next__(self) -> str:
        line = next(self.text)
        self.taken.append(line)
        return line

    def record(self) -> str:
        """The text of the record just read, without its last line break."""
        record, self.taken = "".join(self.taken), []
        return record.removesuffix("\n").removesuffix("\r")


def _member_records(source_file, archive, member, opener, encoding, columns, delimiter=DELIMITER):
    """Records of one member aligned to ``columns`` by normalized header name."""
    with opener() as raw:
        lines = _Lines(_text_stream(raw, encoding))
        reader = _reader(lines, delimiter)
        header = next(reader, None)
        if header is None:
            return
        names = [normalize_header(h) for h in header]
        if len(set(names)) != len(names):
            return
        position = {n: i for i, n in enumerate(names)}
        index = [position.get(c) for c in columns]
        width = len(names)
        lines.record()
        for row_no, fields in enumerate(reader, start=1):
            n = len(fields)
            cells = [fields[i] if i is not None and i < n else None for i in index]
            yield (source_file, archive, member, row_no, n, width, cells, lines.record())


def record_batches(batches: Iterator[pa.RecordBatch], columns: list[str], plain_suffix: str | None = None,
                   delimiter: str = DELIMITER):
    """``mapInArrow`` body: (path, content) batches to aligned records.

    Archives that cannot be opened, members that cannot be read to their end
    and members whose normalized headers repeat a name are skipped here; the
    inventory reports them.  An ``encodings`` column names the members to read
    and their encodings; without it members are read twice, first to find out.
    """
    out = _Batcher(RECORD_ARROW)
    for batch in batches:
        contents = batch.column("content")
        known = batch.column("encodings").to_pylist() if "encodings" in batch.schema.names else [None] * len(batch)
        for i, path in enumerate(batch.column("path").to_pylist()):
            encodings = None if known[i] is None else {m["member"]: m["encoding"] for m in known[i]}
            for row in _file_records(path, contents[i].as_py() or b"", columns, plain_suffix, delimiter, encodings):
                if (ready := out.add(row)) is not None:
                    yield ready
    if (ready := out.flush()) is not None:
        yield ready


def _file_records(path, content, columns, plain_suffix, delimiter=DELIMITER, encodings=None):
    if plain_suffix:
        if path.endswith(plain_suffix):
            opener = _bytes_opener(content)
            encoding = _encoding(opener) if encodings is None else encodings[""]
            yield from _member_records(path, path, None, opener, encoding, columns, delimiter)
        return
    if not is_zip_path(path):
        return
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = [info.filename for info in zf.infolist()]
    except Exception:  # unreadable archives are reported by the inventory
        return
    for name in filter(is_loadable_member, names):
        opener = _zip_member_opener(zf, name)
        try:
            encoding = _encoding(opener) if encodings is None else encodings.get(name)
        except Exception:  # damaged members are reported by the inventory
            continue
        if encoding is not None:
            yield from _member_records(f"{archive_name(path)}/{name}", path, name, opener, encoding, columns, delimiter)


MEMBER_ARROW = pa.schema(
    [("archive", pa.string()), ("member", pa.string()), ("content", pa.binary()), ("error", pa.string())]
)
MEMBER_SCHEMA = "archive string, member string, content binary, error string"
_MEMBER_BATCH_BYTES = 64 << 20


def _archive_members(path: str, content: bytes):
    """The bytes of each loadable member, or why it or the whole archive cannot be read."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = [info.filename for info in zf.infolist()]
    except Exception as exc:  # reported as an error row
        yield path, None, None, f"{type(exc).__name__}: {exc}"
        return
    for name in filter(is_loadable_member, names):
        try:
            row = path, name, zf.read(name), None
        except Exception as exc:  # reported as an error row
            row = path, name, None, f"{type(exc).__name__}: {exc}"
        yield row


def member_batches(batches: Iterator[pa.RecordBatch]):
    """``mapInArrow`` body: archives to their loadable members' bytes, or error rows.

    Batches are flushed after about 64 MiB of member bytes.
    """
    out = _Batcher(MEMBER_ARROW)
    pending = 0
    for batch in batches:
        contents = batch.column("content")
        for i, path in enumerate(batch.column("path").to_pylist()):
            for row in _archive_members(path, contents[i].as_py() or b"") if is_zip_path(path) else ():
                pending += len(row[2] or b"")
                ready = out.add(row)
                if ready is None and pending >= _MEMBER_BATCH_BYTES:
                    ready = out.flush()
                if ready is not None:
                    pending = 0
                    yield ready
    if (ready := out.flush()) is not None:
        yield ready
