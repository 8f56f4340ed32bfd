"""Find credentials in texts: known spellings, and encoded keys and tokens whose structure holds."""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches, ship_library

#: Credentials by spelling: (kind, pattern, group whose length counts, its least length).
SPELLED = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: Every kind of finding, in the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")

#: What the first and last line of every armoured private key end with.
ARMOUR = "PRIVATE KEY-----"
#: What OpenSSH's encoding of keys begins with.
OPENSSH = b"openssh-key-v1\0"
#: Object identifiers of encryption by password begin with one of these.
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

_HINTS = re.compile(r"(?i:passw|secret|token|api_?key)", re.ASCII)
#: An armour's header lines and body. Line ends may be written as escapes, as in JSON, where a slash may be escaped as well.
_ARMOURED = re.compile(
    r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----((?:(?:[\r\n]|\\+[rn])+[A-Za-z0-9-]+:\x20[^\r\n\\]*(?=[\r\n\\]))*)"
    r"((?:[A-Za-z0-9+/=\s]|\\+[nrt/])+)-----END (?:[A-Z0-9]+ )*PRIVATE KEY-----"
)
_BREAKS = re.compile(r"\s|\\+[nrt]?")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
#: Where the base64 text of a private key may begin, in a longer word too, and its lines.
_KEY_STARTS = re.compile(r"(?<![A-Za-z0-9+])(?:M[A-I][A-Za-z0-9+/]{30}|b3BlbnNzaC1rZXktdjEA)")
_LINES = re.compile(r"[A-Za-z0-9+/]+(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
_LONG = re.compile(r"\S{24,}")
_HEX = re.compile(r"(?:[0-9a-fA-F]{2})+")


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential in a text, in code points, ends exclusive.

    Spelled credentials are reported as they match. A string that may be base64 or hex is
    reported only if it decodes to a private key whose nested lengths add up, or if it is a
    signed token whose header and payload are JSON and name an algorithm.
    """
    if not text:
        return []
    found = []
    long_words = _LONG.search(text) is not None
    for kind, pattern, group, least in SPELLED:
        if _HINTS.search(text) if kind == "assign" else long_words or kind == "access" and "AKIA" in text:
            found += [(kind, *match.span()) for match in pattern.finditer(text) if len(match[group]) >= least]
    if long_words:
        found += [("signed_token", *match.span()) for match in _SIGNED.finditer(text) if is_signed_token(*match.groups())]
        found += [("private_key", *match.span()) for match in _ENCODED.finditer(text) if holds_private_key(decoded(match[0]))]
        found += bare_keys(text)
    if ARMOUR in text:
        found += [("private_key", *match.span()) for match in _ARMOURED.finditer(text) if is_armoured_key(*match.groups())]
    keys = [span for span in found if span[0] == "private_key"]
    inner = {a for a in keys for b in keys if a != b and b[1] <= a[1] and a[2] <= b[2]}
    return sorted(set(found) - inner, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def bare_keys(text: str) -> list[tuple[str, int, int]]:
    """Private keys in base64 that follow a path or run over several lines without an armour.

    The length that a key states tells where it ends.
    """
    found, end = [], 0
    for start in _KEY_STARTS.finditer(text):
        if start.start() < end:
            continue
        lines = _LINES.match(text, start.start())[0]
        places = [k for k, character in enumerate(lines) if character not in "\r\n"]
        size = stated_size("".join(lines[k] for k in places))
        if size > len(places):
            continue
        places = places[: -(-size // 3) * 4]
        word = "".join(lines[k] for k in places)
        if is_private_key(decoded(word)):
            end = start.start() + places[-1] + 1
            found.append(("private_key", start.start(), end))
    return found


def stated_size(word: str) -> int:
    """The number of bytes that the lengths at the beginning of a base64 key add up to."""
    head = decoded(word[:8])
    if head[0] == 0x30:
        more = head[1] & 0x7F if head[1] >= 0x80 else 0
        return 2 + more + (int.from_bytes(head[2 : 2 + more], "big") if more else head[1])
    data, at = decoded(word.rstrip("=")[: len(word) // 4 * 4]), len(OPENSSH)
    number = lambda: int.from_bytes(data[at : at + 4], "big")
    for _ in range(3):
        at += 4 + number()
    fields, at = number() + 1, at + 4  # the public keys, then the private ones
    for _ in range(fields):
        if at >= len(data):
            return len(word) + 1
        at += 4 + number()
    return at


def decoded(word: str) -> bytes:
    """The bytes that a hex or base64 string stands for; none if it is neither."""
    if _HEX.fullmatch(word):
        return bytes.fromhex(word)
    plain = word.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Whether the parts are a web token: a JSON header that names its algorithm, and JSON claims."""
    try:
        head, claims = (json.loads(decoded(part)) for part in (header, payload))
    except (ValueError, RecursionError):
        return False
    signed = isinstance(head, dict) and isinstance(head.get("alg"), str)
    return signed and isinstance(claims, dict) and (bool(signature) or head["alg"] == "none")


def is_armoured_key(headers: str, body: str) -> bool:
    """Whether the lines between an armour's first and last are a private key.

    Headers that name a cipher say that the body is encrypted: then it has no structure but
    whole cipher blocks.
    """
    data = decoded(_BREAKS.sub("", body))
    return is_private_key(data) or "DEK-Info:" in headers and len(data) >= 16 and len(data) % 8 == 0


def holds_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key, or a text with an armoured one."""
    if ARMOUR.encode() in data:
        return any(is_armoured_key(*match.groups()) for match in _ARMOURED.finditer(data.decode("latin-1")))
    return is_private_key(data)


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in a DER or OpenSSH encoding, by all its nested lengths."""
    if data.startswith(OPENSSH):
        return _has_length_prefixed_fields(data[len(OPENSSH) :])
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags == [0x30, 0x04]:  # an encryption by password and the encrypted key
        algorithm = _elements(parts[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and algorithm[0][1].startswith(BY_PASSWORD)
    if not parts or tags[0] != 0x02 or parts[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [0x30, 0x04]:  # a version, an algorithm and the key as octets
        algorithm = _elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags[1:2] == [0x04] or len(tags) >= 6 and set(tags) == {0x02}  # elliptic curve; integers of RSA or DSA


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) pairs that fill ``data`` exactly; None if the lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def _has_length_prefixed_fields(data: bytes) -> bool:
    """Cipher, key derivation and its options, each after its length, then a count of keys."""
    for _ in range(3):
        length = int.from_bytes(data[:4], "big")
        if len(data) < 4 + length + 4:
            return False
        data = data[4 + length :]
    return int.from_bytes(data[:4], "big") >= 1


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row of ``docs``.

    A null or empty text has an empty array. Rows are independent: repeated ids and null ids
    give one result each.
    """

    def run(batch: pa.RecordBatch) -> dict:
        texts = (text and text.decode("utf-8", "replace") for text in batch.column(1).to_pylist())
        spans = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text)] for text in texts]
        return {"doc_id": batch.column(0), "secrets": spans}

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(texts, run, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def redacted(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every credential replaced by ``mask``; overlapping ones by a single mask."""
    spans = find_secrets(text)
    if not spans:
        return text
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_secrets(texts: Column, mask: str = "[secret]") -> Column:
    """The column of texts without credentials; null stays null."""
    ship_library(SparkSession.active())

    @F.udf("string", useArrow=True)
    def clean(text: str | None) -> str | None:
        return redacted(text, mask)

    return clean(texts)


def span_list(secrets: Column) -> Column:
    """Findings as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
