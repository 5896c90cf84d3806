"""Range asymmetric numeral system (rANS) for token ids, with numpy over many lanes at once.

A segment of tokens shares one table of symbol frequencies. Its blocks are coded apart from
each other. In a block, consecutive tokens go to ``LANES`` interleaved coder states, and
checkpoints hold these states at even steps, so that a reader can decode all parts between
checkpoints side by side, or only those it needs.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES, CHECKPOINTS, BLOCK_TOKENS = 32, 8, 65_536
SCALE_BITS, WORD_BITS, LEAST_STATE = 20, 32, 1 << 31
_SCALE, _WORD = np.uint64(SCALE_BITS), np.uint64(WORD_BITS)


@dataclass
class Block:
    """One block: lane states and read position at each checkpoint, then the coded words."""

    states: bytes
    positions: list[int]
    payload: bytes
    checksum: int


class Frequencies:
    """Symbols of a segment and their shares of 2**SCALE_BITS, none of them zero."""

    def __init__(self, symbols: np.ndarray, share: np.ndarray):
        self.symbols, self.share = symbols.astype(np.uint32), share.astype(np.uint64)
        self.below = np.cumsum(self.share) - self.share

    @classmethod
    def of(cls, symbols: np.ndarray, counts: np.ndarray) -> Frequencies:
        if len(symbols) > 1 << SCALE_BITS - 1:
            raise ValueError("too many distinct tokens for the frequency scale")
        share = counts.astype(np.int64) * ((1 << SCALE_BITS) - len(counts)) // counts.sum() + 1
        share[np.argmax(share)] += (1 << SCALE_BITS) - share.sum()
        return cls(symbols, share)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.diff(self.symbols, prepend=np.uint32(0)).astype("<u4").tobytes()
                             + self.share.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        gaps, share = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(gaps, dtype=np.uint32), share)


def encode(tokens: np.ndarray) -> tuple[Frequencies, list[Block]]:
    """Code a non-empty segment of token ids."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    table = Frequencies.of(symbols, counts[symbols])
    index = (np.cumsum(counts > 0) - 1)[tokens]
    blocks = -(-len(tokens) // BLOCK_TOKENS)
    steps = -(-len(tokens) // (blocks * LANES * CHECKPOINTS)) * CHECKPOINTS
    filled = np.full(blocks * steps * LANES, np.argmax(table.share))  # the cheapest symbol fills the end
    filled[:len(tokens)] = index
    lanes = filled.reshape(blocks, steps, LANES).transpose(1, 0, 2)
    state = np.full((blocks, LANES), LEAST_STATE, np.uint64)
    words = np.empty((steps, blocks, LANES), "<u4")
    sent = np.empty((steps, blocks, LANES), bool)
    states = np.empty((blocks, CHECKPOINTS, LANES), "<u8")
    for step in range(steps - 1, -1, -1):
        share, below = table.share[lanes[step]], table.below[lanes[step]]
        over = state >= share << np.uint64(63 - SCALE_BITS)
        words[step], sent[step] = state, over
        state = np.where(over, state >> _WORD, state)
        times = state // share
        state = (times << _SCALE) + (state - times * share) + below
        if step % (steps // CHECKPOINTS) == 0:
            states[:, step // (steps // CHECKPOINTS)] = state
    out = []
    for b in range(blocks):
        read = np.concatenate([[0], np.cumsum(sent[:, b].sum(1))])
        payload = words[:, b][sent[:, b]].tobytes()
        held = states[b].tobytes()
        out.append(Block(held, read[:-1:steps // CHECKPOINTS].tolist(), payload, zlib.crc32(payload, zlib.crc32(held))))
    return table, out


def decode(table: Frequencies, blocks: list[Block], n_tokens: int) -> np.ndarray:
    """The token ids of a segment; raises ValueError if a block is damaged."""
    for block in blocks:
        if zlib.crc32(block.payload, zlib.crc32(block.states)) != block.checksum:
            raise ValueError("checksum mismatch in a token block")
    steps = -(-n_tokens // (len(blocks) * LANES * CHECKPOINTS))  # between two checkpoints
    words = np.frombuffer(b"".join(b.payload for b in blocks) + b"\0" * 4, "<u4")
    base = np.cumsum([0] + [len(b.payload) // 4 for b in blocks[:-1]])
    at = (base[:, None] + np.array([b.positions for b in blocks])).reshape(-1, 1)
    state = np.frombuffer(b"".join(b.states for b in blocks), "<u8").reshape(-1, LANES)
    symbol_at = np.repeat(np.arange(len(table.share)), table.share.astype(np.int64))
    out = np.empty((len(state), steps, LANES), np.uint32)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        index = symbol_at[slot]
        out[:, step] = table.symbols[index]
        state = table.share[index] * (state >> _SCALE) + slot - table.below[index]
        short = state < LEAST_STATE
        taken = np.cumsum(short, axis=1)
        word = words[np.minimum(at + taken - short, len(words) - 1)]
        state = np.where(short, state << _WORD | word, state)
        at = at + taken[:, -1:]
    return out.reshape(-1)[:n_tokens]
