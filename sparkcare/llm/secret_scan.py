"""Secrets in texts: passwords and tokens by their look, keys and signed tokens by what they decode to.

Some secrets show by their surroundings or their letters: an assignment to a
name such as ``password``, an access key id, a long hexadecimal number. Those
are found by pattern alone.

Private keys and signed tokens are base64 or hexadecimal text like much else
(checksums, pictures, public keys). A candidate counts only if it decodes to
such a structure. A key is a tree of elements whose nested lengths must fill
each other exactly and whose types must be those of a private key; a signed
token starts with a JSON header that names its signature algorithm. Text that
is itself encoded as base64 is decoded and searched too. A key may be wrapped
over lines, also where the line ends were written as ``\\n`` or became blanks.

Null and empty texts hold no secrets. Texts are searched whole, in time that
grows with their length.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What is found by pattern alone: kinds in the order in which they are listed at the same place.
PATTERNS = {
    "assign": re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
#: Letters that an assigned value has at least.
VALUE_LETTERS = 6
#: What is confirmed by decoding it.
PRIVATE_KEY, SIGNED_TOKEN = "private_key", "signed_token"
KINDS = [*PATTERNS, PRIVATE_KEY, SIGNED_TOKEN]

#: Runs that can begin an encoded key or text, and parts that can be a signed token.
ENCODED = re.compile(r"[A-Za-z0-9+/]{40,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[w-z][A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]{22,}(?![A-Za-z0-9_.-])")
HEX = re.compile(r"[0-9A-Fa-f]{80,}")
#: A line of base64 that follows another, however the line end was written.
NEXT_LINE = re.compile(r"(?:\s{1,8}|(?:\\r)?\\n)([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
#: Bytes of the largest key looked for: several times what a 65,536-bit RSA key takes.
KEY_BYTES = 1 << 18
#: How often text within text is decoded.
DEPTH = 2

OPENSSH = b"openssh-key-v1\0"
INTEGER, BITS, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30
#: Object ids of encryption by password (PKCS #5 and PKCS #12), which mark encrypted keys.
PASSWORD_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Type, begin and end of the content of the element at a place; None if there is no whole header."""
    if at + 2 > len(data):
        return None
    kind, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        more = size - 0x80
        if not 1 <= more <= 4 or start + more > len(data):
            return None
        size, start = int.from_bytes(data[start:start + more]), start + more
    return kind, start, start + size


def elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill a range exactly; none if they don't."""
    found = []
    while at < end:
        part = element(data, at)
        if part is None or part[2] > end:
            return []
        found.append(part)
        at = part[2]
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are one whole private key in a common encoding."""
    if data.startswith(OPENSSH):
        return openssh_size(data) == len(data)
    top = element(data, 0)
    if top is None or top[0] != SEQUENCE or top[2] != len(data):
        return False
    parts = elements(data, top[1], top[2])
    kinds = [kind for kind, _, _ in parts]
    if not parts:
        return False
    first = data[parts[0][1]:parts[0][2]]
    if kinds[0] == INTEGER and len(first) == 1:
        inner = [kind for kind, _, _ in elements(data, *parts[1][1:])] if kinds[1:2] == [SEQUENCE] else []
        return (set(kinds) == {INTEGER} and len(kinds) in (6, 9)  # DSA, RSA
                or kinds[1:2] == [OCTETS] and first == b"\1" and set(kinds[2:]) <= {0xA0, 0xA1}  # elliptic curve
                or inner[:1] == [OBJECT_ID] and kinds[2:3] == [OCTETS])  # any, with its algorithm named
    if kinds == [SEQUENCE, OCTETS]:  # encrypted by a password
        names = elements(data, *parts[0][1:])
        return bool(names) and names[0][0] == OBJECT_ID and data[names[0][1]:names[0][2]].startswith(PASSWORD_ENCRYPTION)
    return False


def openssh_size(data: bytes) -> int | None:
    """Bytes that an OpenSSH key takes by its nested lengths; None if they are not all there."""
    at = len(OPENSSH)

    def skip(count: int) -> None:
        nonlocal at
        for _ in range(count):
            at += 4 + int.from_bytes(data[at:at + 4])

    skip(3)  # cipher, key derivation and its options
    keys = int.from_bytes(data[at:at + 4])
    at += 4
    if not 1 <= keys <= 16:
        return None
    skip(keys + 1)  # public keys, and one part with the private ones
    return at if at <= len(data) else None


def _decoded(text: str) -> bytes:
    """The bytes of base64 without padding; a last letter that no byte ends in is ignored."""
    text = text[:len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _wrapped(text: str, start: int, end: int, size: int) -> tuple[str, list[tuple[int, int]]]:
    """Base64 from a run on over the following lines, until ``size`` letters are there, and where each line lies."""
    lines, length = [(start, end)], end - start
    while length < size:
        line = NEXT_LINE.match(text, end)
        if line is None:
            break
        lines.append(line.span(1))
        end = line.end()
        length += line.end(1) - line.start(1)
    return "".join(text[a:b] for a, b in lines), lines


def _key_end(text: str, start: int, end: int) -> int | None:
    """Where a private key ends whose base64 begins with the run given; None if there is none."""
    head = _decoded(text[start:start + 40])
    if head.startswith(OPENSSH):
        letters, lines = _wrapped(text, start, end, KEY_BYTES * 4 // 3)
        data = _decoded(letters)
        size = openssh_size(data)
    else:
        top = element(head, 0)
        if top is None or top[0] != SEQUENCE or top[2] > KEY_BYTES:
            return None
        size = top[2]
        letters, lines = _wrapped(text, start, end, -(-size * 4 // 3))
        data = _decoded(letters)
    if size is None or size > len(data) or not is_private_key(data[:size]):
        return None
    rest = -(-size * 4 // 3)  # letters that hold the key
    for a, b in lines:
        if rest <= b - a:
            return PADDING.match(text, a + rest).end()
        rest -= b - a
    return None


def is_signed_token(text: str) -> bool:
    """Whether the first of three parts is a JSON header that names a signature algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(text[:text.index(".")] + "==="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and header["alg"].lower() != "none"


def confirmed(text: str, depth: int = DEPTH) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of private keys and signed tokens."""
    for found in TOKEN.finditer(text):
        if is_signed_token(found[0]):
            yield found.start(), found.end(), SIGNED_TOKEN
    for found in HEX.finditer(text):
        if is_private_key(binascii.unhexlify(found[0][:len(found[0]) // 2 * 2])):
            yield found.start(), found.end(), PRIVATE_KEY
    at = 0
    while found := ENCODED.search(text, at):
        start, at = found.span()
        end = _key_end(text, start, at)
        if end is not None:
            yield start, end, PRIVATE_KEY
            at = end
        elif depth and _decoded(text[start:start + 40]).isascii():
            inner = _decoded(text[start:at]).decode("ascii", "replace")
            for kind in sorted({kind for _, _, kind in confirmed(inner, depth - 1)}):
                yield start, PADDING.match(text, at).end(), kind


def secrets_in(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of each secret in a text, by start and then by kind as listed."""
    if not text:
        return []
    found = [(m.start(), m.end(), kind) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text)
             if kind != "assign" or len(m[2]) >= VALUE_LETTERS]
    return sorted([*found, *confirmed(text)], key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(text: Column | str) -> Column:
    """The secrets of a text column: an array of (start, stop, kind), in code points, by start and kind."""

    @F.pandas_udf("array<struct<start: bigint, stop: bigint, kind: string>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"start": a, "stop": b, "kind": kind} for a, b, kind in secrets_in(text)] for text in batch], dtype=object)

    return spans(text)
