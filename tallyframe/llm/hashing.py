"""64-bit hashes of words, word runs and character runs, computed with numpy
over the UTF-8 bytes of whole texts.

A word's hash is a polynomial over its bytes, read from running sums, so one
pass over a text hashes all of its words. Texts are taken in bounded slices cut
between words: memory does not grow with a text's length.
"""

from __future__ import annotations

import numpy as np

_SLICE = 1 << 20
#: Bytes of text that numpy works on at once.
PIECE = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, kept for the next call."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, _SLICE + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: ASCII white space: words are what stands between it.
WHITE_SPACE = byte_class(b" \t\n\r\x0b\f")


def word_bounds(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs of bytes outside ``gap``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~gap[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _slices(raw: bytes, gap: np.ndarray):
    """Cut ``raw`` into pieces of about ``_SLICE`` bytes that end between words."""
    at = 0
    while at < len(raw):
        end = min(at + _SLICE, len(raw))
        while end < len(raw) and not gap[raw[end]]:
            end += 1
        yield np.frombuffer(raw, dtype=np.uint8, count=end - at, offset=at)
        at = end


def word_hashes(raw: bytes, gap: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One hash per word of ``raw``, in order."""
    out = []
    for data in _slices(raw, gap):
        start, end = word_bounds(data, gap)
        if len(start):
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(_VALUES[data] * _power("up", _BASE, len(data)), out=sums[1:])
            out.append(mix((sums[end] - sums[start]) * _power("down", _INVERSE, len(data))[start]))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def runs(items: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive items; a shorter input is one
    run, an empty one has none."""
    if not len(items):
        return np.zeros(0, dtype=np.uint64)
    length = min(length, len(items))
    n = len(items) - length + 1
    h = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        h = h * _BASE + items[i:i + n]
    return mix(h)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's word runs, letters A-Z lowered.
    Null and blank texts have none."""
    return np.unique(runs(word_hashes((text or "").encode("utf-8", "surrogatepass").lower()), words))


def byte_runs(raw: bytes, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive bytes; a shorter text is one
    run, an empty one has none."""
    length, out = min(length, len(raw)), []
    for at in range(0, len(raw) - length + 1 if raw else 0, _SLICE - length):
        data = np.frombuffer(raw, dtype=np.uint8, count=min(_SLICE, len(raw) - at), offset=at)
        n = min(_SLICE - length, len(data) - length + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * _power("up", _BASE, len(data)), out=sums[1:])
        out.append(mix((sums[length:length + n] - sums[:n]) * _power("down", _INVERSE, n)))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _pieces(raw: bytes, gap: np.ndarray, every: int, again: int):
    """``(begin, end, more)`` of pieces of about ``PIECE`` bytes, see ``joined``."""
    at, more = 0, True
    while more:
        end, keep, size = len(raw), 0, PIECE
        while at + size < len(raw) and keep <= 0:
            end = at + size
            while end < len(raw) and not gap[raw[end]]:
                end += 1
            start = word_bounds(np.frombuffer(raw, dtype=np.uint8, count=end - at, offset=at), gap)[0]
            keep, size = (len(start) - again) // every * every, 2 * size
        more = keep > 0 and end < len(raw)
        if more:
            start = np.append(start, end - at + 1)
            yield at, at + int(start[keep + again]) - 1, True  # the line end put behind it stands for the gap
            at += int(start[keep])
        else:
            yield at, len(raw), False


def joined(texts: list[bytes], gap: np.ndarray, every: int = 1, again: int = 0):
    """Texts side by side in buffers of about ``PIECE`` bytes, so numpy works on
    many short texts at once. Yields ``(buffer, starts, which, more)``: where each
    piece starts, the text it belongs to, and whether that text goes on. A longer
    text is cut between words into pieces of its own. Each but the last adds a
    multiple of ``every`` words, and the next one repeats its last ``again`` words."""
    held, which, goes_on, total = [], [], [], 0

    def out():
        starts = np.cumsum([0] + [len(p) + 1 for p in held])[:-1]
        return np.frombuffer(b"\n".join(held) + b"\n", dtype=np.uint8), starts, np.array(which), np.array(goes_on)

    for i, raw in enumerate(texts):
        for begin, end, more in _pieces(raw, gap, every, again):
            if held and total + end - begin > PIECE:
                yield out()
                held, which, goes_on, total = [], [], [], 0
            held.append(raw[begin:end])
            which.append(i)
            goes_on.append(more)
            total += end - begin + 1
    if held:
        yield out()


def word_parts(data: np.ndarray, start: np.ndarray, end: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """Hashes of the words from ``start`` to ``end``: a row each, with the hash
    of the first ``length`` bytes for each length, and of the whole word last."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power("up", _BASE, len(data)), out=sums[1:])
    down, base = _power("down", _INVERSE, len(data))[start], sums[start]
    ends = [np.minimum(end, start + n) for n in lengths] + [end]
    return mix(np.stack([(sums[e] - base) * down + np.uint64(i) for i, e in enumerate(ends)], axis=1))
