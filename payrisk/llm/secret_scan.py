"""Secret scans with structural confirmation.

Three plain patterns find assignments, access keys and long hex strings. Runs of
base64 or hex characters are then decoded and parsed: a key is reported only if
its nested lengths add up, a signed token only if its header is JSON that names
an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import slices

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "public_key", "ssh_key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Between two lines of a value: a break, as such or escaped as in a JSON string, and the next line's indent.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)(?:[\x20\t]|\\+t)*"
_JOINT = re.compile(_BREAK)
# The letter of an escaped break or tab just before a value is not part of it.
_ENCODED = re.compile(rf"[A-Za-z0-9+/](?<!\\[nrt])[A-Za-z0-9+/]{{39,}}(?:{_BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
_HEX_BYTES = re.compile(r"[0-9A-Fa-f]{64,}")
# Whole runs only, and only those that two more follow: time stays in proportion to the text.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)(?=\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")
# How the encoding of a key begins: a DER sequence, an OpenSSH private key, an OpenSSH public key.
_KEY_START = re.compile(r"M[A-P]|b3BlbnNzaC1rZXktdjEA|AAAAB3NzaC")
_FULL_LINE = 40


def der_children(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, content start, content end) of the DER values that fill ``data[start:end]``; None if they don't."""
    found = []
    while start < end:
        if start + 2 > end:
            return None
        tag, length, start = data[start], data[start + 1], start + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or start + size > end:
                return None
            length, start = int.from_bytes(data[start:start + size], "big"), start + size
        if start + length > end:
            return None
        found.append((tag, start, start + length))
        start += length
    return found


def key_kind(data: bytes) -> str | None:
    """``private_key``, ``public_key`` or ``ssh_key`` if ``data`` parses as one, else None."""
    if data.startswith(b"openssh-key-v1\0"):
        position = 15
        for _ in range(3):  # cipher, derivation function and its options, each with its length in front
            position += 4 + int.from_bytes(data[position:position + 4], "big")
        return "ssh_key" if position + 4 <= len(data) else None
    if data[:4] == b"\0\0\0\x07" and data[4:8] == b"ssh-":
        return "ssh_key"
    if data[:1] != b"\x30":
        return None
    outer = der_children(data, 0, len(data))
    if not outer or len(outer) != 1:
        return None
    inner = der_children(data, *outer[0][1:])
    if not inner or len(inner) < 2:
        return None
    tags = [tag for tag, _, _ in inner]
    if tags[0] == 0x02 and inner[0][2] - inner[0][1] == 1:  # a version number comes first
        integers = len(tags) >= 9 and all(tag == 0x02 for tag in tags[:9])
        wrapped = len(tags) >= 3 and tags[1:3] == [0x30, 0x04]
        curve = tags[1] == 0x04
        return "private_key" if integers or wrapped or curve else None
    if tags[:2] == [0x30, 0x03] and len(tags) == 2:
        algorithm = der_children(data, *inner[0][1:])
        return "public_key" if algorithm and algorithm[0][0] == 0x06 else None
    return "public_key" if tags == [0x02, 0x02] and inner[0][2] - inner[0][1] >= 64 else None


def _decoded(encoded: str) -> bytes:
    """Base64 without its line breaks, indents and padding, as bytes; a lone last character is left out."""
    body = _JOINT.sub("", encoded).rstrip("=")
    body = body[:-1] if len(body) % 4 == 1 else body
    return binascii.a2b_base64(body + "=" * (-len(body) % 4))


def _stated_lines(run: str, start: int) -> str:
    """The lines of ``run`` from ``start`` on, as many as the length at the start of their DER value asks for."""
    head = _decoded(run[start:start + 12])
    size = head[1] & 0x7F if head[1] & 0x80 else 0
    wanted = 2 + size + (int.from_bytes(head[2:2 + size], "big") if size else head[1])
    held, line = 0, start
    for joint in _JOINT.finditer(run, start):
        held += joint.start() - line
        if held * 3 // 4 >= wanted:
            return run[start:joint.start()]
        line = joint.end()
    return run[start:]


def _is_token_header(part: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the plain patterns, in code points, end exclusive."""
    lengths = ((m.start(), m.end(), "assign", len(m[2]) >= 8) for m in _ASSIGN.finditer(text))
    found = [(start, end, kind) for start, end, kind, whole in lengths if whole]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return found


def key_candidates(run: str, start: int, end: int) -> Iterator[str]:
    """The parts of ``run`` that may be one key with the first line ``run[start:end]``."""
    if start == 0:
        yield run
    elif end - start < _FULL_LINE or not _KEY_START.match(run, start):
        return
    elif run[start] == "b":  # such a key does not state its length
        yield run[start:]
    yield run[start:end]
    # Below the first line, only lengths that a key can have (two bytes) are followed.
    if start == 0 or run[start] == "M" and _decoded(run[start:start + 4])[1] <= 0x82:
        yield _stated_lines(run, start)


def keys_in_run(run: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the keys in lines of base64; any line may be a key's first, and ordinary lines may follow it."""
    joints = [joint.span() for joint in _JOINT.finditer(run)]
    done = 0
    for start, end in zip([0, *(after for _, after in joints)], [*(before for before, _ in joints), len(run)], strict=True):
        if start < done:
            continue
        for candidate in key_candidates(run, start, end):
            if kind := key_kind(_decoded(candidate)):
                done = start + len(candidate)
                yield start, done, kind
                break


def token_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of signed tokens; a header may follow other characters of its run."""
    done = 0
    for match in _TOKEN.finditer(text):
        start = text.find("eyJ", match.start(), match.end())
        if start >= done and _is_token_header(text[start:match.end()]):
            done = match.end(2)
            yield start, done, "signed_token"


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of encoded values that parse as keys or signed tokens."""
    found = [(match.start() + start, match.start() + end, kind) for match in _ENCODED.finditer(text) for start, end, kind in keys_in_run(match[0])]
    for match in _HEX_BYTES.finditer(text):
        if kind := key_kind(bytes.fromhex(match[0][:len(match[0]) // 2 * 2])):
            found.append((match.start(), match.end(), kind))
    return found + list(token_spans(text)) if "eyJ" in text else found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``found``, an array of (``start``, ``end``, ``kind``, ``base``).

    Spans are in code points, ordered by start, then by kind as listed in ``KINDS``; ``base`` marks those of
    the plain patterns. A null or empty text has none. Whole texts are read, of any length; repeated rows are
    reported each; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                         T.StructField("kind", T.StringType()), T.StructField("base", T.BooleanType())])
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                                ("base", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {kind: place for place, kind in enumerate(KINDS)}
        for batch in slices(batches):
            found = []
            for text in batch.column(1).to_pylist():
                rows = [(*s, True) for s in base_spans(text)] + [(*s, False) for s in confirmed_spans(text)] if text else []
                rows.sort(key=lambda s: (s[0], order[s[2]], s[1]))
                found.append([dict(zip(("start", "end", "kind", "base"), s, strict=True)) for s in rows])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["doc_id", "found"])

    return source.mapInArrow(scan, T.StructType([source.schema["doc_id"], T.StructField("found", T.ArrayType(span))]))
