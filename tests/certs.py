"""A small DER encoder for made-up test certificates (unsigned; never valid for TLS)."""

from __future__ import annotations

import base64
import datetime as dt


def tlv(tag: int, body: bytes) -> bytes:
    n = len(body)
    if n < 0x80:
        head = bytes([n])
    else:
        size = (n.bit_length() + 7) // 8
        head = bytes([0x80 | size]) + n.to_bytes(size, "big")
    return bytes([tag]) + head + body


def oid(dotted: str) -> bytes:
    arcs = [int(x) for x in dotted.split(".")]
    out = bytearray([arcs[0] * 40 + arcs[1]])
    for arc in arcs[2:]:
        chunk = [arc & 0x7F]
        arc >>= 7
        while arc:
            chunk.append(0x80 | (arc & 0x7F))
            arc >>= 7
        out.extend(reversed(chunk))
    return tlv(0x06, bytes(out))


def name(*attrs: tuple[str, str]) -> bytes:
    return tlv(0x30, b"".join(tlv(0x31, tlv(0x30, oid(o) + tlv(0x0C, v.encode()))) for o, v in attrs))


def time_value(epoch: int) -> bytes:
    t = dt.datetime.fromtimestamp(epoch, dt.timezone.utc)
    if t.year < 2050:
        return tlv(0x17, t.strftime("%y%m%d%H%M%SZ").encode())
    return tlv(0x18, t.strftime("%Y%m%d%H%M%SZ").encode())


def certificate(cn: str | None, sans: list[str] | None, issuer: list[tuple[str, str]],
                not_before: int, not_after: int) -> bytes:
    subject = name(("2.5.4.3", cn)) if cn is not None else tlv(0x30, b"")
    alg = tlv(0x30, oid("1.2.840.10045.4.3.2"))
    spki = tlv(0x30, tlv(0x30, oid("1.2.840.10045.2.1")) + tlv(0x03, b"\x00\x04" + b"\x01" * 64))
    parts = [tlv(0xA0, tlv(0x02, b"\x02")), tlv(0x02, b"\x01\x23"), alg, name(*issuer),
             tlv(0x30, time_value(not_before) + time_value(not_after)), subject, spki]
    if sans is not None:
        general = tlv(0x30, b"".join(tlv(0x82, s.encode()) for s in sans))
        ext = tlv(0x30, oid("2.5.29.17") + tlv(0x04, general))
        parts.append(tlv(0xA3, tlv(0x30, ext)))
    tbs = tlv(0x30, b"".join(parts))
    return tlv(0x30, tbs + alg + tlv(0x03, b"\x00" + b"\x02" * 8))


def leaf(der: bytes, ts_ms: int, precert: bool) -> tuple[str, str]:
    """(leaf_input, extra_data) in base64 for a type 0 or type 1 entry."""
    head = b"\x00\x00" + ts_ms.to_bytes(8, "big")
    if not precert:
        body = head + b"\x00\x00" + len(der).to_bytes(3, "big") + der + b"\x00\x00"
        extra = b"\x00\x00\x00"
    else:
        body = head + b"\x00\x01" + b"\x11" * 32 + b"\x00\x00\x05tbs..\x00\x00"
        extra = len(der).to_bytes(3, "big") + der + b"\x00\x00\x00"
    return base64.b64encode(body).decode(), base64.b64encode(extra).decode()
