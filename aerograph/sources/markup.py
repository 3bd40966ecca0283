"""Reading GraphML documents as a stream of lines with the standard XML parser."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from itertools import batched
from xml.parsers import expat

import pyarrow as pa

_SLICE = 1 << 20
_BATCH = 5_000
_DATA = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
_SCHEMA = pa.schema([
    ("file", pa.string()), ("landed", pa.int64()), ("seq", pa.int64()), ("kind", pa.string()),
    ("attrs", pa.struct([("id", pa.string()), ("source", pa.string()), ("target", pa.string())])), ("data", _DATA),
    ("rows", pa.int64()), ("nodes", pa.int64()), ("edges", pa.int64()), ("complete", pa.bool_()),
])


class ElementReader:
    """Collects the ``node`` and ``edge`` elements that close while text is fed in.

    ``found`` lists them with their attributes and ``data`` children, entities
    and CDATA decoded and spaces kept; the caller empties it.
    """

    def __init__(self, opening: str = ""):
        self.found: list[dict] = []
        self._path: list = []
        self._key = self._value = None
        self._parser = expat.ParserCreate("utf-8", "}")
        self._parser.buffer_text = True
        self._parser.StartElementHandler = self._start
        self._parser.EndElementHandler = self._end
        self._parser.CharacterDataHandler = self._characters
        self._parser.Parse(opening, False)

    def feed(self, text: str, last: bool = False) -> bool:
        """Read the next part of the document; False if it is malformed."""
        try:
            self._parser.Parse(text, last)
        except expat.ExpatError:
            return False
        return True

    def _start(self, name: str, attrs: dict[str, str]) -> None:
        name, element = name.rpartition("}")[2], None
        if name in ("node", "edge"):
            element = {"kind": name, "attrs": {a: attrs.get(a) for a in ("id", "source", "target")}, "data": []}
        elif name == "data" and self._path and isinstance(self._path[-1], dict):
            element, self._key = [], attrs.get("key")
            self._value = element
        self._path.append(element)

    def _end(self, _name: str) -> None:
        element = self._path.pop()
        if isinstance(element, dict):
            self.found.append(element)
        elif element is not None:
            self._path[-1]["data"].append({"key": self._key, "value": "".join(element)})
            self._value = None

    def _characters(self, text: str) -> None:
        if self._value is not None:
            self._value.append(text)


def declared_encoding(start: bytes) -> str:
    """Encoding of an XML document by its byte-order mark or its declaration; UTF-8 without either."""
    for mark, name in ((codecs.BOM_UTF8, "utf-8-sig"), (codecs.BOM_UTF16_LE, "utf-16"), (codecs.BOM_UTF16_BE, "utf-16"),
                       (b"<\0", "utf-16-le"), (b"\0<", "utf-16-be")):
        if start.startswith(mark):
            return name
    named = re.match(rb"""<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z0-9._-]+)["']""", start)
    return named[1].decode() if named else "utf-8"


class _Decoder:
    """Turns the raw lines of a file into text, by the encoding that its beginning declares."""

    def __init__(self):
        self.held, self.decoder = b"", None

    def read(self, raw: bytes, last: bool = False) -> str:
        """The next part of the text; nothing until the declaration is complete."""
        self.held += raw
        if self.decoder is None:
            if b">" not in self.held and len(self.held) < 1000 and not last:
                return ""
            self.decoder = codecs.getincrementaldecoder(declared_encoding(self.held))()
        held, self.held = self.held, b""
        return self.decoder.decode(held, last)


class _Document:
    """One file being read: its rows so far, the elements found, and whether it is well-formed."""

    def __init__(self, file: str, landed: int | None):
        self.file, self.landed, self.last_seq = file, landed, None
        self.decoder = _Decoder()
        self.rows, self.counts, self.intact, self.reader = 0, {"node": 0, "edge": 0}, True, ElementReader()

    def add(self, seq, text: str | bytes | None) -> Iterator[dict]:
        """Read the next row; text comes decoded, or as bytes in the encoding of the file."""
        if self.rows and seq == self.last_seq:
            return
        if isinstance(text, bytes):
            try:
                text = self.decoder.read((b"\n" if self.rows else b"") + text)
            except (UnicodeError, LookupError):
                text, self.intact = "", False
        else:
            text = ("\n" if self.rows else "") + (text or "")
        self.rows, self.last_seq = self.rows + 1, seq
        for start in range(0, len(text), _SLICE):
            fine = self.reader.feed(text[start:start + _SLICE])
            yield from self._take()
            if not fine:
                # What follows cannot mend the document, but its whole elements still count.
                self.intact, self.reader = False, ElementReader("<rest>")
                break

    def close(self) -> Iterator[dict]:
        try:
            complete = self.reader.feed(self.decoder.read(b"", last=True), last=True) and self.intact
        except (UnicodeError, LookupError):
            complete = False
        yield {"file": self.file, "landed": self.landed, "kind": "document", "rows": self.rows,
               "nodes": self.counts["node"], "edges": self.counts["edge"], "complete": complete}

    def _take(self) -> Iterator[dict]:
        for element in self.reader.found:
            self.counts[element["kind"]] += 1
            yield {"file": self.file, "landed": self.landed, "seq": sum(self.counts.values()), **element}
        self.reader.found.clear()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    document = None
    for batch in batches:
        for file, landed, seq, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if document is None or document.file != file:
                if document is not None:
                    yield from document.close()
                document = _Document(file, landed)
            yield from document.add(seq, text)
    if document is not None:
        yield from document.close()


def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements of the documents in ``batches`` of ``file, landed, seq, text``, sorted by file and seq.

    Each document ends with a row of kind ``document`` that holds its counts
    and whether it is well-formed.  Only the element being read is held.
    """
    for records in batched(_records(batches), _BATCH):
        yield pa.RecordBatch.from_pylist(list(records), _SCHEMA)


def read_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole elements of ``file, text`` rows that hold whole elements each, in any order."""
    for batch in batches:
        found = []
        for file, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            reader = ElementReader("<row>")
            reader.feed(text or "")
            found += [{"file": file, "kind": e["kind"], "data": e["data"]} for e in reader.found]
        yield pa.RecordBatch.from_pylist(
            found, pa.schema([("file", pa.string()), ("kind", pa.string()), ("data", _DATA)]))
