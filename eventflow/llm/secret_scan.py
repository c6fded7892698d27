"""Secrets in texts: known notations, and candidates that decode to a private key or a signed token."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "key", "token"]
SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

OPENSSH = b"openssh-key-v1\0"
# Base64 of a sequence's first byte, 0x30, or of the OpenSSH mark
BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{30,}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]7373682[Dd])[0-9A-Fa-f]{60,}")
# A key's letters go on after line breaks, also after those written as \n inside a string
LETTERS = re.compile(r"([A-Za-z0-9+/]+)(?:\\r|\\n|[\r\n])*")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
KEY_BYTES = 1 << 16  # no private key is longer, as its length is written in two bytes

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def der_value(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag, start and end of the value at ``at``; a length that isn't well formed raises ``ValueError``."""
    if at + 2 > len(data):
        raise ValueError("no header")
    tag, size, start = data[at], data[at + 1], at + 2
    if size > 0x80:
        start += size - 0x80
        size = int.from_bytes(data[at + 2:start])
        if size < 0x80 or size >> 8 * (start - at - 3) == 0:
            raise ValueError("length longer than needed")
    elif size == 0x80:
        raise ValueError("no length")
    return tag, start, start + size


def der_items(data: bytes, start: int, end: int) -> list[tuple[int, bytes]]:
    """Tags and values that fill ``data[start:end]`` exactly."""
    items = []
    while start < end:
        tag, first, start = der_value(data, start)
        items.append((tag, data[first:start]))
    if start != end:
        raise ValueError("a value reaches past its parent")
    return items


def der_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with, or 0: RSA, DSA, elliptic-curve or wrapped with its algorithm."""
    try:
        tag, start, end = der_value(data, 0)
        if tag != SEQUENCE or end > len(data):
            return 0
        items = der_items(data, start, end)
        tags = [t for t, _ in items]
        if tags[:1] != [INTEGER] or items[0][1] not in (b"\0", b"\1"):
            return 0
        numbers = len(tags) >= 6 and set(tags[:6]) == {INTEGER} and min(len(v) for _, v in items[1:6]) > 0
        curve = tags[1:2] == [OCTETS] and len(items[1][1]) >= 16
        wrapped = tags[1:3] == [SEQUENCE, OCTETS] and der_items(items[1][1], 0, len(items[1][1]))[0][0] == OBJECT_ID
        return end if numbers or curve or wrapped else 0
    except (ValueError, IndexError):
        return 0


def part_end(data: bytes, at: int) -> int:
    """End of the part at ``at``, which begins with its length."""
    return at + 4 + int.from_bytes(data[at:at + 4])


def openssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with, or 0."""
    if not data.startswith(OPENSSH):
        return 0
    at = len(OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at = part_end(data, at)
    keys, at = int.from_bytes(data[at:at + 4]), at + 4
    if not 0 < keys < 100:
        return 0
    for _ in range(keys + 1):  # the public keys and the private part
        start, at = at, part_end(data, at)
        if at == start + 4:
            return 0
    return at if at <= len(data) else 0


def key_size(data: bytes) -> int:
    return der_key_size(data) or openssh_key_size(data)


def base64_key_end(text: str, start: int) -> int:
    """End of the private key whose base64 letters begin at ``start``, or 0."""
    letters, ends, most = [], [], KEY_BYTES * 4 // 3
    size, at = 0, start
    while size < most and (run := LETTERS.match(text, at, at + most)):
        letters.append(run[1])
        size += len(run[1])
        ends.append((size, run.end(1)))
        at = run.end()
    joined = "".join(letters)
    used = key_size(base64.b64decode(joined + "A" * (-size % 4)))
    needed = -(-used * 4 // 3)
    if not used or needed > size:
        return 0
    return next(end - (total - needed) for total, end in ends if total >= needed)


def is_signed_token(header: str) -> bool:
    """Whether ``header`` decodes to an object that names a signature algorithm."""
    try:
        told = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(told, dict) and isinstance(told.get("alg"), str) and told["alg"].lower() != "none"


def secret_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each secret, in code points."""
    yield from (("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8)
    yield from (("access", *m.span()) for m in ACCESS_ID.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))
    for m in BASE64_KEY.finditer(text):
        if end := base64_key_end(text, m.start()):
            yield "key", m.start(), end
    for m in HEX_KEY.finditer(text):
        if used := key_size(bytes.fromhex(m[0][:min(len(m[0]), 2 * KEY_BYTES) // 2 * 2])):
            yield "key", m.start(), m.start() + 2 * used
    yield from (("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1]))


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind``, ``start`` and ``end`` (exclusive), in code points of the whole text.

    * ``assign``: a value of 8 or more characters given to a name like password, token or api_key;
    * ``access``: an access key id; ``hex``: 32 or more lower-case hexadecimal digits;
    * ``key``: base64 or hexadecimal digits that decode to a private key, all of whose nested lengths fit;
    * ``token``: three base64 parts of which the first decodes to a header that names a signature algorithm.

    Certificates, public keys, encrypted keys with a header of their own and unsigned tokens are none.
    Spans of one kind don't overlap, those of several may; they are ordered by start, then by kind as
    above.  Null and empty texts have none.  Each row is judged alone, so repeated rows and null ids
    change nothing, and an input column named ``secrets`` is replaced.
    """
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        found = (sorted(secret_spans(t or ""), key=lambda s: (s[1], KINDS.index(s[0]))) for t in texts)
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], dtype=object)

    return docs.withColumn("secrets", scan.asNondeterministic()(F.col(text_column)))
