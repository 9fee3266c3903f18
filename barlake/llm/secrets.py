"""Secrets in texts: credential patterns, and encoded keys and tokens confirmed by structure.

Long base64 and hex strings are common and mostly harmless.  They are reported as keys or
signed tokens only after decoding: a private key must parse as nested length-prefixed
fields that fill it exactly, and a signed token must start with a JSON header naming its
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import text_slices

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "signed")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""", re.A | re.I
)
# Runs are matched whole, so asking for the least length only skips runs that are too short.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# A framed block, or how base64 starts a private key: a DER sequence of up to 64 KB whose first
# field is a version of one byte, or the name of the OpenSSH format.  Quoted texts may write line
# breaks and slashes with backslashes.
KEY_START = re.compile(
    r"-----BEGIN [A-Z0-9 ]*-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z0-9 ]*-----"
    r"|M(?:[A-H][A-Za-z0-9+/_-]CAQ|I[GH][A-Za-z0-9+/_-]AgE|I[I-L][A-Za-z0-9+/_-]{2}[AQgw]IB)"
    r"|b3BlbnNzaC1rZXktdjEA"
)
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]+")
PADDING = re.compile(r"={0,2}")
# The next line of a wrapped key, after a break that may be escaped or split a quoted string.
KEY_LINE = re.compile(r"""(?:\s|\\[nrt]?|["']\s*(?:\+\s*)?["'])*([A-Za-z0-9+/_-]+)={0,2}""")
# Characters that tell the size of a DER key, and those of the largest key of 64 KB.
HEAD, MOST = 12, 4 * (65536 + 4) // 3
ESCAPED_BREAK = re.compile(r"\\[nrt]?|\s+")
HEX_KEY = re.compile(r"30(?:[0-7][0-9A-Fa-f]|81[0-9A-Fa-f]{2}|82[0-9A-Fa-f]{4})0201(?:[0-9A-Fa-f]{2}){14,}")
# How base64 starts a JSON object: a brace, then a quote or a space.
HEADER_START = re.compile(r"ey[A-DI-L]")
TOKEN_RUN = re.compile(r"[A-Za-z0-9_-]+")
TOKEN_REST = re.compile(r"\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# The first name in a header, and what follows it.
FIRST_NAME = re.compile(rb'\{\s*"(?:[^"\\]|\\.)*"\s*(.)', re.S)

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
REDACTED = "[secret]"

INTEGER, BITS, OCTETS, SEQUENCE = 0x02, 0x03, 0x04, 0x30
OPENSSH = b"openssh-key-v1\0"


def decoded(run: str) -> bytes:
    """Bytes of a base64 string in either alphabet, line breaks ignored; empty if it is none."""
    plain = ESCAPED_BREAK.sub("", run).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each field, or None where the lengths do not fill ``data`` exactly."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at : at + width], "big")
            at += width
        if at + size > len(data):
            return None
        fields.append((tag, data[at : at + size]))
        at += size
    return fields


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a DER private key or an OpenSSH key file's content.

    A DER key is one sequence: a version, then the numbers of the key, an algorithm with
    an octet string, or the octets of a curve key.
    """
    if data.startswith(OPENSSH):
        size = int.from_bytes(data[15:19], "big")
        return 0 < size <= len(data) - 19
    if not data or data[0] != SEQUENCE:
        return False
    outer = der_fields(data)
    fields = der_fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not fields or len(fields) < 2 or fields[0][0] != INTEGER or len(fields[0][1]) != 1:
        return False
    tags = [tag for tag, _ in fields]
    if tags[1] == SEQUENCE:
        return len(tags) > 2 and tags[2] == OCTETS and bool(der_fields(fields[1][1]))
    return tags[1] == OCTETS or (len(tags) >= 6 and set(tags) == {INTEGER})


def key_size(data: bytes) -> int:
    """Bytes of the whole key that ``data`` begins; more than ``data`` has while lengths are missing."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        # Cipher, key derivation and its options; the number of keys; the public and the private part.
        for gap in (0, 0, 0, 4, 0):
            at += gap
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        # These ciphers put a tag after the private part.
        return at + 16 * any(cipher in data[19:48] for cipher in (b"-gcm@", b"-poly1305@"))
    width = data[1] & 0x7F if data[1] >= 0x80 else 0
    return 2 + width + (int.from_bytes(data[2 : 2 + width], "big") if width else data[1])


def key_end(text: str, start: int, run_end: int) -> int | None:
    """End of the base64 private key at ``start``, over as many lines as it fills; None if it is none.

    ``run_end`` is the end of its first line.  Lines are joined only as far as the lengths read
    so far demand, so what merely starts like a key costs little.
    """
    length, wanted = run_end - start, HEAD
    head = decoded(text[start : start + HEAD]) if length >= HEAD else b""
    if head and head[0] == SEQUENCE and length > -(-4 * key_size(head) // 3):
        return None
    parts = [text[start : min(run_end, start + MOST + 1)]]
    at = PADDING.match(text, run_end).end()
    while wanted <= MOST:
        while length < wanted:
            line = KEY_LINE.match(text, at)
            if not line:
                return None
            parts.append(line[1])
            length, at = length + len(line[1]), line.end()
        parts = ["".join(parts)]
        data = decoded(parts[0][:wanted])
        if not data:
            return None
        needed = -(-4 * key_size(data) // 3)
        if needed <= wanted:
            return at if length == needed and is_private_key(data) else None
        wanted = needed
    return None


def key_spans(text: str) -> list[tuple[str, int, int]]:
    """Private keys in base64, with their frame if they have one, and in hex."""
    spans, at, run_end = [], 0, 0
    while m := KEY_START.search(text, at):
        if m[1]:
            end = m.end() if is_private_key(decoded(m[1])) else None
        else:
            if m.start() >= run_end:
                run_end = BASE64_RUN.match(text, m.start()).end()
            end = key_end(text, m.start(), run_end)
        if end:
            spans.append(("key", m.start(), end))
        at = end or m.start() + 1
    spans += [("key", *m.span()) for m in HEX_KEY.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    return spans


def is_token_header(text: str, start: int, end: int) -> bool:
    """Whether this first part of a dotted token decodes to a JSON header with an algorithm."""
    # Most runs that start like a header already break off after its first name.
    name = FIRST_NAME.match(decoded(text[start : min(start + 128, end)]))
    if name and name[1] != b":":
        return False
    try:
        header = json.loads(decoded(text[start:end]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def signed_spans(text: str) -> list[tuple[str, int, int]]:
    """Signed tokens, also where the word before them looks like the start of one."""
    spans, at, run_end, rest = [], 0, 0, None
    while m := HEADER_START.search(text, at):
        at = m.start() + 1
        if m.start() >= run_end:
            run_end = TOKEN_RUN.match(text, m.start()).end()
            rest = TOKEN_REST.match(text, run_end)
        if not rest:
            # No token starts in a run that two more parts don't follow.
            at = run_end
        elif is_token_header(text, m.start(), run_end):
            spans.append(("signed", m.start(), rest.end()))
            at = run_end = rest.end()
    return spans


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by start, then kind."""
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    spans += key_spans(text) + signed_spans(text)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, in whole texts; null and empty texts have none.

    Spans of different kinds may overlap, as where a password is a long hex string.
    """

    def scan(batches):
        for batch, texts in text_slices(batches):
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts.to_pylist()
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str) -> str:
    """The text with each secret, or overlapping secrets together, replaced by a mark."""
    merged: list[list[int]] = []
    for _, start, end in secret_spans(text):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    edges = [0, *(x for span in merged for x in span), len(text)]
    return REDACTED.join(text[a:b] for a, b in list(pairwise(edges))[::2])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns, with the secrets in ``text`` replaced; ``n_chars`` follows if present."""
    schema = docs.schema

    def redact(batches):
        for batch in batches:
            for part, _ in text_slices(iter([batch])):
                at = part.schema.get_field_index("text")
                texts = pa.array([None if t is None else redacted(t) for t in part.column(at).to_pylist()], pa.string())
                yield part.set_column(at, pa.field("text", pa.string()), texts)

    clean = docs.mapInArrow(redact, schema)
    if "n_chars" in docs.columns:
        size = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", size.cast(schema["n_chars"].dataType))
    return clean
