"""An adaptive range coder for token ids, many blocks side by side in numpy.

The previous two ids and the previous one each predict the next id: the one
that followed them last time, with a confidence that hits raise and misses
lower. The third prediction needs no context: how often ids of each binary
length have begun with which bits so far. An id is coded as a choice between
the first two predictions and the binary lengths, and in the latter case by its
leading bits as the third one expects them; its last bits follow as they are.
What the choice costs is learned for every mix of the confidences and of the
last id's length, so the predictions weigh as much as they have earned. Every
block starts afresh and can be read alone. All arithmetic is on integers, so encoder and
decoder agree on every machine.
"""

from __future__ import annotations

import numpy as np

#: Choices: the order-2 prediction, the order-1 prediction, then binary lengths 0 to 16.
CHOICES = 19
#: Bits after an id's first one that are predicted without context.
LEADING = 4
SLOTS = 4096
MIXES = 4 * 4 * 17
UNIT_BITS = 14
RATE = 5
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
LENGTHS = np.array([i.bit_length() for i in range(1 << 16)], np.int64)


def certain(n: int) -> np.ndarray:
    """Where the intervals of ``n`` choices start once the choice of the row is certain; every one keeps one unit."""
    return np.array([[i + (((1 << UNIT_BITS) - n) if i > d else 0) for i in range(n)] for d in range(n)], np.int16)


def even(n: int) -> np.ndarray:
    """Where the intervals of ``n`` choices start before anything is known."""
    return (np.arange(n) * ((1 << UNIT_BITS) // n)).astype(np.int16)


CERTAIN, CERTAIN_BITS = certain(CHOICES), certain(1 << LEADING)


class Predictor:
    """What ``n`` blocks have seen so far."""

    def __init__(self, n: int) -> None:
        self.tables = np.tile(even(CHOICES), (n * MIXES, 1))
        self.frequent = np.tile(even(1 << LEADING), (n * 17, 1))
        self.next = np.zeros((2, n * SLOTS), np.uint16)
        self.sure = np.zeros((2, n * SLOTS), np.int8)
        self.rows = np.arange(n)
        self.slots, self.mixes = self.rows * SLOTS, self.rows * MIXES
        self.one = self.two = np.zeros(n, np.int64)
        self.starts = np.full((n, CHOICES + 1), 1 << UNIT_BITS, np.int16)

    def predict(self) -> None:
        """Sets the two predicted ids and ``starts``, where the interval of each choice starts."""
        mixed = self.one * 0x9E3779B1
        self.at = (
            self.slots + (((mixed + self.two * 0x85EBCA6B) >> 12) & (SLOTS - 1)),
            self.slots + ((mixed >> 12) & (SLOTS - 1)),
        )
        self.guess = self.next[0].take(self.at[0]), self.next[1].take(self.at[1])
        self.trust = self.sure[0].take(self.at[0]), self.sure[1].take(self.at[1])
        self.mix = self.mixes + (self.trust[0] * 4 + self.trust[1]) * 17 + LENGTHS.take(self.one)
        self.found = self.tables.take(self.mix, axis=0)
        self.starts[:, :CHOICES] = self.found

    def leading(self, rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Where the interval of each value of the leading bits starts, for ids of these lengths, and where the last ends."""
        self.place = rows * 17 + length
        starts = np.full((len(rows), (1 << LEADING) + 1), 1 << UNIT_BITS, np.int16)
        starts[:, :-1] = self.frequent.take(self.place, axis=0)
        return starts

    def learn_leading(self, starts: np.ndarray, bits: np.ndarray) -> None:
        found = starts[:, :-1]
        self.frequent[self.place] = found + ((CERTAIN_BITS.take(bits, axis=0) - found) >> RATE)

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        self.tables[self.mix] = self.found + ((CERTAIN.take(choice, axis=0) - self.found) >> RATE)
        for k in (0, 1):
            hit, trust, at = self.guess[k] == ids, self.trust[k], self.at[k]
            self.next[k][at] = np.where(trust > 0, self.guess[k], ids)
            self.sure[k][at] = np.where(hit, np.minimum(trust + 1, 3), np.maximum(trust - 1, 0))
        self.two, self.one = self.one, ids


def narrowed(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The blocks whose interval is narrower than a word; it is cut where the upper word would change."""
    on = np.flatnonzero(width <= LOW_WORD)
    a, w = low[on], width[on]
    crossing = (a ^ (a + w)) > LOW_WORD
    width[on] = np.where(crossing, (~a + np.uint64(1)) & LOW_WORD, w) << WORD
    return on


def encode(ids: np.ndarray) -> list[bytes]:
    """The coded form of each row of ``ids``, which are below 65,536."""
    n, size = ids.shape
    seen, rows = Predictor(n), np.arange(n)
    low, width = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64)
    owners, words = [], []

    def put_out() -> None:
        on = narrowed(low, width)
        owners.append(on)
        words.append((low[on] >> WORD).astype("<u4"))
        low[on] <<= WORD

    for now in np.ascontiguousarray(ids.T).astype(np.int64):
        seen.predict()
        length = LENGTHS.take(now)
        choice = np.where(seen.guess[0] == now, 0, np.where(seen.guess[1] == now, 1, length + 2))
        start = seen.starts[rows, choice]
        unit = width >> np.uint64(UNIT_BITS)
        low += unit * start.astype(np.uint64)
        width[:] = unit * (seen.starts[rows, choice + 1] - start).astype(np.uint64)
        put_out()
        more = np.flatnonzero(choice > 3)  # ids above 1 have bits after the first
        if len(more):
            bits = length[more] - 1
            last = np.maximum(bits - LEADING, 0)
            rest = now[more] & ((1 << bits) - 1)
            value = rest >> last
            starts = seen.leading(more, length[more])
            start = starts[np.arange(len(more)), value]
            share = (starts[np.arange(len(more)), value + 1] - start).astype(np.uint64)
            unit = width[more] >> np.uint64(UNIT_BITS)
            part = (unit * share) >> last.astype(np.uint64)
            low[more] += unit * start.astype(np.uint64) + part * (rest & ((1 << last) - 1)).astype(np.uint64)
            width[more] = part
            put_out()
            seen.learn_leading(starts, value)
        seen.learn(now, choice)
    owners += [rows, rows]
    words += [(low >> WORD).astype("<u4"), (low & LOW_WORD).astype("<u4")]
    owner, word = np.concatenate(owners), np.concatenate(words)
    ends = np.cumsum(np.bincount(owner, minlength=n))[:-1]
    return [part.tobytes() for part in np.split(word[np.argsort(owner, kind="stable")], ends)]


def decode(blocks: list[bytes], size: int) -> np.ndarray:
    """The ids of blocks of ``size`` ids each."""
    n = len(blocks)
    seen, rows = Predictor(n), np.arange(n)
    longest = max(map(len, blocks)) // 4 + 1
    words = np.zeros((n, longest), np.uint64)
    for row, block in enumerate(blocks):
        words[row, : len(block) // 4] = np.frombuffer(block, "<u4")
    low, width = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64)
    code, at = (words[:, 0] << WORD) | words[:, 1], np.full(n, 2)
    out = np.zeros((size, n), np.uint16)

    def take_in() -> None:
        on = narrowed(low, width)
        low[on] <<= WORD
        code[on] = (code[on] << WORD) | words[on, np.minimum(at[on], longest - 1)]
        at[on] += 1

    for i in range(size):
        seen.predict()
        unit = width >> np.uint64(UNIT_BITS)
        value = np.minimum((code - low) // unit, (1 << UNIT_BITS) - 1).astype(np.int16)
        choice = (seen.starts[:, 1:CHOICES] <= value[:, None]).sum(axis=1)
        start = seen.starts[rows, choice]
        low += unit * start.astype(np.uint64)
        width[:] = unit * (seen.starts[rows, choice + 1] - start).astype(np.uint64)
        take_in()
        now = np.where(choice == 0, seen.guess[0], np.where(choice == 1, seen.guess[1], choice == 3)).astype(np.int64)
        more = np.flatnonzero(choice > 3)
        if len(more):
            bits = choice[more] - 3
            last = np.maximum(bits - LEADING, 0)
            starts = seen.leading(more, bits + 1)
            unit = width[more] >> np.uint64(UNIT_BITS)
            value = np.minimum((code[more] - low[more]) // unit, (1 << UNIT_BITS) - 1).astype(np.int16)
            value = (starts[:, 1:-1] <= value[:, None]).sum(axis=1)
            start = starts[np.arange(len(more)), value]
            share = (starts[np.arange(len(more)), value + 1] - start).astype(np.uint64)
            part = (unit * share) >> last.astype(np.uint64)
            low[more] += unit * start.astype(np.uint64)
            rest = ((code[more] - low[more]) // part).astype(np.int64)
            low[more] += part * rest.astype(np.uint64)
            width[more] = part
            take_in()
            seen.learn_leading(starts, value)
            # Damaged blocks decode to wrong ids, not to none.
            now[more] = ((1 << bits) | (value << last) | rest) & 0xFFFF
        seen.learn(now, choice)
        out[i] = now
    return out.T
