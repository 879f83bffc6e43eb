"""PNG decoding of one file's bytes with zlib and NumPy (no imaging library).

Supports non-interlaced 8-bit greyscale, grey+alpha, RGB, RGBA and palette
images, all five row filters, and checks chunk CRCs and the end marker, so
truncated or corrupt files are reported with a reason instead of decoded
wrongly. Used inside Arrow batches on the executors.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}


class DecodeError(ValueError):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _chunks(data: bytes):
    i = 8
    n = len(data)
    while i < n:
        if i + 8 > n:
            raise DecodeError("truncated")
        length, kind = struct.unpack(">I4s", data[i:i + 8])
        end = i + 12 + length
        if end > n:
            raise DecodeError("truncated")
        body = data[i + 8:i + 8 + length]
        (crc,) = struct.unpack(">I", data[i + 8 + length:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise DecodeError("corrupt")
        yield kind, body
        i = end
        if kind == b"IEND":
            return
    raise DecodeError("truncated")


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    filters = rows[:, 0]
    data = rows[:, 1:].astype(np.int32)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        f = int(filters[y])
        line = data[y]
        if f == 0:
            cur = line
        elif f == 1:
            cur = line.copy()
            for x in range(bpp, stride):
                cur[x] = (cur[x] + cur[x - bpp]) & 0xFF
        elif f == 2:
            cur = (line + prev) & 0xFF
        elif f == 3:
            cur = line.copy()
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                cur[x] = (cur[x] + ((left + prev[x]) >> 1)) & 0xFF
        elif f == 4:
            cur = line.copy()
            for x in range(stride):
                a = cur[x - bpp] if x >= bpp else 0
                b = prev[x]
                c = prev[x - bpp] if x >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                cur[x] = (cur[x] + pred) & 0xFF
        else:
            raise DecodeError("corrupt")
        out[y] = cur
        prev = cur
    return out.astype(np.uint8)


def decode(data: bytes | None) -> np.ndarray:
    """Pixels as a (height, width, channels) uint8 array; raises DecodeError with a reason."""
    if not data:
        raise DecodeError("empty")
    if not data.startswith(SIGNATURE):
        raise DecodeError("not_png")
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise DecodeError("corrupt")
    width, height, depth, color, _comp, _filt, interlace = header
    if depth != 8 or interlace != 0 or color not in _CHANNELS:
        raise DecodeError("unsupported")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error:
        raise DecodeError("corrupt") from None
    src_channels = 1 if color == 3 else _CHANNELS[color]
    stride = width * src_channels
    if len(raw) != height * (stride + 1):
        raise DecodeError("truncated")
    pix = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, stride, src_channels)
    if color == 3:
        if palette is None:
            raise DecodeError("corrupt")
        idx = pix.reshape(height, width)
        if idx.max(initial=0) >= len(palette):
            raise DecodeError("corrupt")
        return palette[idx]
    return pix.reshape(height, width, src_channels)
