"""Arithmetic coding of token ids in blocks that are coded side by side.

Each block can be decoded alone. An id is predicted from the one before it (order 1)
and from the two before it (order 2). One symbol says which prediction holds or, if
neither does, which id it is. How often each symbol occurs in the block (order 0) is
written before the code and decides how many bits the symbol takes. A block's symbols
and frequencies are worked out on whole arrays; the steps that depend on each other
are taken for one id of every block at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

#: The most ids of a block: enough for its frequencies to pay, few enough to have many blocks side by side.
BLOCK_IDS = 8192
MAX_ID = 65535

#: Where the followers of two ids are kept.
SLOTS = 2048
#: Symbols: the prediction of order 2 or 1, then the ids that occur in the block, ascending.
HIT_2, HIT_1, FIRST_ID = 0, 1, 2
#: Frequencies are shares of 16,384, more than a block has symbols.
SHARE_BITS = 14
WORD_BITS = 24
WORD_MASK = (1 << WORD_BITS) - 1
#: An interval narrower than the first width is widened by a word, so none is wider than the second.
#: Numbers up to there are exact as floating-point numbers, which divide faster.
NARROW, WIDEST = 1 << 28, 1 << 52


def _last_followers(symbols: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each place, the symbol at the last earlier place with the same slot, or -1."""
    order = np.argsort(slots, kind="stable")
    sorted_slots = slots[order]
    same = np.flatnonzero(sorted_slots[1:] == sorted_slots[:-1])
    found = np.full(len(symbols), -1, dtype=np.int32)
    found[order[same + 1]] = symbols[order[same]]
    return found


def _symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a block, and the symbol of every id."""
    occurs = np.zeros(MAX_ID + 1, dtype=bool)
    occurs[ids] = True
    distinct = np.flatnonzero(occurs)
    symbol_of = np.empty(distinct[-1] + 1, dtype=np.uint16)
    symbol_of[distinct] = np.arange(FIRST_ID, FIRST_ID + len(distinct))
    plain = symbol_of[ids]
    symbols = plain.copy()
    symbols[1:][plain[1:] == _last_followers(plain[1:], plain[:-1])] = HIT_1
    symbols[2:][plain[2:] == _last_followers(plain[2:], (plain[1:-1] * 29 + plain[:-2]) & (SLOTS - 1))] = HIT_2
    return distinct, symbols


def _ends(counts: np.ndarray) -> np.ndarray:
    """Where each symbol's share ends; none is empty."""
    totals = np.cumsum(counts)
    return totals * ((1 << SHARE_BITS) - len(counts)) // totals[-1] + np.arange(1, len(counts) + 1)


def _pack_counts(distinct: np.ndarray, counts: np.ndarray) -> bytes:
    numbers = np.concatenate([counts, np.diff(distinct, prepend=0)]).astype("<u2")
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 2).T.tobytes(), 1)


def _unpack_counts(data: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The distinct ids, the counts of all symbols, and the code that follows them."""
    unpacker = zlib.decompressobj()
    numbers = np.frombuffer(unpacker.decompress(data), dtype=np.uint8).reshape(2, -1).T.copy().view("<u2").reshape(-1).astype(np.int64)
    if not unpacker.eof:
        raise zlib.error("the block ends within its frequencies")
    symbols = len(numbers) // 2 + 1
    return np.cumsum(numbers[symbols:]), numbers[:symbols], unpacker.unused_data


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code each row of ``ids`` (blocks by at most 8,192 ids, 0 to 65,535) on its own."""
    blocks, length = ids.shape
    begins, shares = np.empty((blocks, length), dtype=np.uint16), np.empty((blocks, length), dtype=np.uint16)
    heads = []
    for block, own in enumerate(ids):
        distinct, symbols = _symbols(own)
        counts = np.bincount(symbols, minlength=FIRST_ID + len(distinct))
        heads.append(_pack_counts(distinct, counts))
        ends = _ends(counts)
        begins[block, :] = np.append(0, ends)[symbols]
        shares[block, :] = np.diff(ends, prepend=0)[symbols]

    # Only the width of the interval depends on the ids before; where it begins is added up afterwards.
    width = np.full(blocks, WIDEST)
    units, full = np.empty((length, blocks), dtype=np.int64), np.empty((length, blocks), dtype=bool)
    for unit, share, is_full in zip(units, np.ascontiguousarray(shares.T), full):
        np.right_shift(width, SHARE_BITS, out=unit)
        np.multiply(unit, share, out=width)
        np.less(width, NARROW, out=is_full)
        width <<= is_full * WORD_BITS
    return [head + _code(unit * begin, is_full) for head, unit, begin, is_full in zip(heads, units.T, begins, full.T)]


def _code(moves: np.ndarray, full: np.ndarray) -> bytes:
    """The words of a block: how far its ids move the interval's begin, added up at the word being filled."""
    sums = np.add.reduceat(moves, np.append(0, np.flatnonzero(full[:-1]) + 1))
    # A sum reaches over three words.
    words = np.zeros(len(sums) + 2, dtype=np.int64)
    words[:-2] = sums >> 2 * WORD_BITS
    words[1:-1] += (sums >> WORD_BITS) & WORD_MASK
    words[2:] += sums & WORD_MASK
    over = np.flatnonzero(words > WORD_MASK)
    while len(over):
        carried = words[over] >> WORD_BITS
        words[over] &= WORD_MASK
        words[over - 1] += carried
        over = over[words[over - 1] > WORD_MASK] - 1
    return words.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def decode_blocks(coded: list[bytes], length: int) -> np.ndarray:
    """The ``length`` ids of every block (blocks by ids)."""
    blocks = len(coded)
    heads = [_unpack_counts(data) for data in coded]
    # Symbols of all blocks are numbered through.
    firsts = np.cumsum([0, *(len(counts) for _, counts, _ in heads)])
    begins, shares = np.empty((2, firsts[-1]))
    id_of = np.zeros(firsts[-1], dtype=np.uint16)
    lookup = np.empty((blocks, 1 << SHARE_BITS), dtype=np.uint16)
    words = np.zeros((blocks, max(len(code) for _, _, code in heads) // 3 + 2))
    for block, (distinct, counts, code) in enumerate(heads):
        own = slice(firsts[block], firsts[block + 1])
        ends = _ends(counts)
        shares[own] = np.diff(ends, prepend=0)
        begins[own] = ends - shares[own]
        id_of[own][FIRST_ID:] = distinct
        lookup[block] = np.repeat(np.arange(len(counts), dtype=np.uint16), np.diff(ends, prepend=0))
        low, middle, high = np.frombuffer(code, dtype=np.uint8).reshape(-1, 3).T.astype(np.int32)
        words[block, : len(low)] = low | middle << 8 | high << 16
    symbols = _decode_symbols(lookup.reshape(-1), firsts[:-1], begins, shares, words, length)
    del lookup, words
    _follow_predictions(symbols, firsts[:-1])
    return np.ascontiguousarray(id_of[symbols].T)


def _decode_symbols(lookup: np.ndarray, firsts: np.ndarray, begins: np.ndarray, shares: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """The symbols of every block (ids by blocks)."""
    blocks, most = words.shape
    code, width = (words[:, 0] * (1 << WORD_BITS) + words[:, 1]) * (1 << WORD_BITS) + words[:, 2], np.full(blocks, float(WIDEST))
    base, at, words = np.arange(blocks) << SHARE_BITS, np.arange(blocks) * most + 3.0, words.reshape(-1)
    symbols = np.empty((length, blocks), dtype=np.int64)
    unit, quotient, full, scale = np.empty((4, blocks))
    for symbol in symbols:
        np.multiply(width, 1 / (1 << SHARE_BITS), out=unit)
        np.floor(unit, out=unit)
        np.divide(code, unit, out=quotient)
        place = quotient.astype(np.int64)
        place += base
        np.add(lookup.take(place, mode="clip"), firsts, out=symbol)
        code -= unit * begins.take(symbol)
        np.multiply(unit, shares.take(symbol), out=width)
        # Without branches: 1 where a word is due, else 0.
        np.less(width, NARROW, out=full)
        np.multiply(full, WORD_MASK, out=scale)
        scale += 1
        width *= scale
        code *= scale
        code += full * words.take(at.astype(np.int64), mode="clip")
        at += full
    return symbols


def _follow_predictions(symbols: np.ndarray, firsts: np.ndarray) -> None:
    """Put the predicted ids' symbols in place of hits; ``firsts`` are the first symbols of the blocks."""
    hits_2, hits_1 = symbols == firsts + HIT_2, symbols == firsts + HIT_1
    base = np.arange(len(firsts)) * SLOTS
    after_1, after_2 = np.zeros(symbols.max() + 1, dtype=np.int64), np.zeros(len(firsts) * SLOTS, dtype=np.int64)
    # The first two ids have nothing to be predicted from.
    before, previous = symbols[0], symbols[min(1, len(symbols) - 1)]
    after_1[before] = previous
    for symbol, hit_2, hit_1 in zip(symbols[2:], hits_2[2:], hits_1[2:]):
        slot = previous * 29
        slot += before
        slot &= SLOTS - 1
        slot += base
        symbol[:] = np.where(hit_2, after_2[slot], np.where(hit_1, after_1[previous], symbol))
        after_1[previous] = after_2[slot] = symbol
        before, previous = previous, symbol
