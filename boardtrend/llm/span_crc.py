"""CRC-32 of many stretches of one buffer at once.

A CRC is linear apart from a constant that depends on the length alone.  A byte's
part in it so depends only on its value and on how many bytes follow it, which a
table gives.  A stretch's CRC is the XOR of its bytes' parts and of the constant
of its length.  A stretch longer than the table is cut into blocks; the values of
neighbouring blocks are folded pairwise until one is left.
"""

from __future__ import annotations

from functools import cache

import numpy as np

REACH = 64  # bytes that the table covers
_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)


@cache
def _position_table() -> np.ndarray:
    """The part of each byte value, by the number of bytes that follow it."""
    table = np.zeros((REACH, 256), np.uint32)
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(_POLYNOMIAL), first >> 1)
    table[0] = first
    for distance in range(1, REACH):
        table[distance] = (table[distance - 1] >> 8) ^ first[table[distance - 1] & 255]
    return table.ravel()


@cache
def _steps(power: int) -> np.ndarray:
    """Tables, by byte of a value, that carry the value over 2 ** power further bytes."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    if power == 0:
        return (values >> 8) ^ _position_table()[values & 255]
    return _carry(_carry(values, power - 1), power - 1)


def _carry(values: np.ndarray, power: int) -> np.ndarray:
    steps = _steps(power)
    return steps[0][values & 255] ^ steps[1][values >> 8 & 255] ^ steps[2][values >> 16 & 255] ^ steps[3][values >> 24]


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """CRC of as many zero bytes."""
    value = np.full(len(lengths), _ONES)
    for power in range(int(lengths.max(initial=0)).bit_length()):
        odd = (lengths >> power & 1).astype(bool)
        value[odd] = _carry(value[odd], power)
    return value ^ _ONES


@cache
def _short_constants() -> np.ndarray:
    return _length_constants(np.arange(REACH + 1))


def _xor_parts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """XOR of the parts of each stretch's bytes; a stretch has from 1 to REACH bytes."""
    length = end - start
    begin = np.cumsum(length) - length
    place = np.arange(int(length.sum()))
    byte = data[place + np.repeat(start - begin, length)]
    follow = np.repeat(begin + length - 1, length) - place
    return np.bitwise_xor.reduceat(_position_table()[(follow << 8) + byte], begin)


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each of the given stretches, which hold at least one byte."""
    if not len(start):
        return np.empty(0, np.uint32)
    length = end - start
    if length.max() <= REACH:
        return _xor_parts(data, start, end) ^ _short_constants()[length]
    blocks = -(-length // REACH)
    span = np.repeat(np.arange(len(start)), blocks)
    number = np.arange(len(span)) - np.repeat(np.cumsum(blocks) - blocks, blocks)  # from the stretch's end
    block_end = end[span] - number * REACH
    value = _xor_parts(data, np.maximum(start[span], block_end - REACH), block_end)
    power = REACH.bit_length() - 1
    while len(value) > len(start):
        odd = (number & 1).astype(bool)
        value[odd] = _carry(value[odd], power)
        number >>= 1
        power += 1
        first = np.flatnonzero(np.r_[True, (span[1:] != span[:-1]) | (number[1:] != number[:-1])])
        value, span, number = np.bitwise_xor.reduceat(value, first), span[first], number[first]
    return value ^ _length_constants(length)
