"""Array operations on single images: resizing, cropping and normalising for a model's input."""

from __future__ import annotations

import functools

import numpy as np


@functools.lru_cache(maxsize=256)
def _cover(source: int, target: int) -> np.ndarray:
    """(target, source) weights: the share of each output pixel that every source pixel covers."""
    edges = np.linspace(0, source, target + 1)
    at = np.arange(source)
    shared = np.minimum(at + 1, edges[1:, None]) - np.maximum(at, edges[:-1, None])
    shared = np.clip(shared, 0, None)
    return shared / shared.sum(1, keepdims=True)


def resize_area(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize by averaging the source pixels that each output pixel covers (exact for integer factors)."""
    h, w, _ = img.shape
    if (h, w) == (height, width):
        return img.astype(np.float32)
    rows = np.tensordot(_cover(h, height), img.astype(np.float64), axes=(1, 0))
    return (_cover(w, width) @ rows).astype(np.float32)


@functools.lru_cache(maxsize=256)
def _between(source: int, target: int) -> np.ndarray:
    """(target, source) weights that interpolate between the centres of the two nearest source pixels."""
    at = np.clip((np.arange(target) + 0.5) * source / target - 0.5, 0, source - 1)
    return np.clip(1 - np.abs(at[:, None] - np.arange(source)), 0, None)


def resize_bilinear(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize by interpolating between pixel centres; positions outside the photo take its edge."""
    h, w, _ = img.shape
    rows = np.tensordot(_between(h, height), img.astype(np.float64), axes=(1, 0))
    return (_between(w, width) @ rows).astype(np.float32)


def photo_short(img: np.ndarray, short: int, longest: int | None = None) -> np.ndarray:
    """Interpolate to a short side of ``short`` pixels, fewer where the long side would exceed ``longest``.

    The other side keeps the proportions, rounded down.
    """
    h, w, _ = img.shape
    least, most = min(h, w), max(h, w)
    if longest is not None and most * short > longest * least:
        new_least, new_most = max(1, least * longest // most), longest
    else:
        new_least, new_most = short, most * short // least
    return resize_bilinear(img, *((new_least, new_most) if h <= w else (new_most, new_least)))


def resize_short(img: np.ndarray, short: int, longest: int | None = None) -> np.ndarray:
    """Bring the short side to ``short`` pixels, or fewer where the long side would exceed ``longest``."""
    h, w, _ = img.shape
    scale = short / min(h, w)
    if longest is not None:
        scale = min(scale, longest / max(h, w))
    return resize_area(img, max(1, round(h * scale)), max(1, round(w * scale)))


def centre_crop(img: np.ndarray, size: int) -> np.ndarray:
    """The middle ``size`` x ``size`` pixels; a side shorter than that stays whole."""
    h, w, _ = img.shape
    top, left = max(0, (h - size) // 2), max(0, (w - size) // 2)
    return img[top:top + size, left:left + size]


def to_colour(img: np.ndarray) -> np.ndarray:
    """Three channels: grey is repeated, and a transparency channel is left out."""
    return np.repeat(img[:, :, :1], 3, axis=2) if img.shape[2] < 3 else img[:, :, :3]


def normalise(img: np.ndarray, mean, std) -> np.ndarray:
    """Channel-first floats (value / 255 - mean) / std."""
    x = (img.astype(np.float32) / np.float32(255) - np.asarray(mean, np.float32)) / np.asarray(std, np.float32)
    return np.ascontiguousarray(x.transpose(2, 0, 1))


def to_bytes(x: np.ndarray, shape: tuple[int, int, int], gain: float = 127.5, offset: float = 127.5) -> bytes:
    """Channel-first floats as channel-last bytes: gain * x + offset, truncated and held within 0 to 255."""
    pixels = np.clip(np.floor(np.asarray(x, np.float64) * gain + offset), 0, 255).astype(np.uint8)
    return pixels.reshape(shape).transpose(1, 2, 0).tobytes()
