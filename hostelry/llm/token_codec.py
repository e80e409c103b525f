"""Lossless compression of token ids: adaptive predictions of three orders drive a range coder.

Ids are cut into blocks that start from the same state and carry a checksum, so each can be read alone. Within a
block, order 2 and order 1 predict the id that last followed the last two ids and the last one, and order 0 gives
every id its share of the block so far. One distribution mixes them, each weighted by how often it held up in such a
place. Ids that are new to a block follow a fixed curve, as vocabularies number frequent tokens first.

Blocks are independent, so many are coded side by side: one step of the loops below codes one id of each block.
What was learned is brought up to date at growing intervals (`SWEEPS`).
"""

from __future__ import annotations

import struct
import zlib
from itertools import pairwise

import numpy as np

BLOCK_IDS = 4096
BLOCKS_AT_ONCE = 2048
SLOTS = 4096  # remembered contexts of a block and order
MOST_ID = (1 << 24) - 1
HEAD = "<III"  # ids, crc32 of the words, 32-bit words
SWEEPS = sorted({0, *(n for k in range(5, 11) for n in (1 << k, 3 << k - 1)), *range(2048, BLOCK_IDS + 1, 512)})
ORDER_2, ORDER_1, ORDER_0, NEW = range(4)
EMPTY = np.uint32(0xFFFFFFFF)
_U = np.uint64
_WORD, _SHARE_BITS = _U(32), 16
_FIRST_IDS, _STEEPNESS = 8, 16  # bits: ids in the first group of the curve for new ids, and the share of each
_GROUP_BITS = _FIRST_IDS + _STEEPNESS


class BlockError(ValueError):
    """A block that doesn't match its checksum."""


def new_id_groups(vocabulary: int) -> int:
    """How many groups the curve for new ids needs. Each group has twice the ids of the one before, and an equal share in all."""
    return (vocabulary - 1 + (1 << _FIRST_IDS)).bit_length() - _FIRST_IDS


def new_id_parts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each new id begins on the curve, and its share."""
    ids = ids + _U(1 << _FIRST_IDS)
    group = (np.frexp(ids.astype(np.float64))[1] - (_FIRST_IDS + 1)).astype(np.uint64)
    each = _U(_STEEPNESS) - group
    return (group << _U(_GROUP_BITS)) + (ids - (_U(1 << _FIRST_IDS) << group) << each), _U(1) << each


def new_ids_at(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The new ids at these places of the curve, where they begin, and their shares."""
    group = places >> _U(_GROUP_BITS)
    each = _U(_STEEPNESS) - group
    ids = ((places & _U((1 << _GROUP_BITS) - 1)) >> each) + (_U(1 << _FIRST_IDS) << group) - _U(1 << _FIRST_IDS)
    return ids, places >> each << each, _U(1) << each


class Model:
    """What the ids so far say about the next one, for many blocks at once."""

    def __init__(self, blocks: int):
        lanes = np.arange(blocks)
        self.slots, self.places = (lanes * SLOTS).astype(np.uint32), lanes * 4
        self.tables = [np.full(blocks * SLOTS, EMPTY) for _ in range(2)]
        self.counts = np.ones((blocks * 4, 4), np.int64)
        self.shares = Shares(np.zeros((0, blocks), np.uint32))
        self.weigh()

    def weigh(self) -> None:
        """Turn the counts of what held up into the edges of each prediction's part of the distribution."""
        total = self.counts.sum(1, keepdims=True)
        parts = 1 + self.counts * ((1 << _SHARE_BITS) - 4) // total
        edges = np.concatenate([np.zeros_like(total), np.cumsum(parts, axis=1)], axis=1)
        edges[:, -1] = 1 << _SHARE_BITS
        self.edges = np.ascontiguousarray(edges.T, np.uint64)

    def look_up(self, before: np.ndarray, last: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Where both contexts are remembered, their predictions, and the kind of place by whether these exist and agree."""
        one = last * np.uint32(0x9E3779B1)
        two = (one ^ before) * np.uint32(0x85EBCA6B)
        at = [(self.slots + (key >> np.uint32(20))).astype(np.int64) for key in (two, one)]
        second, first = (table.take(slot) for table, slot in zip(self.tables, at, strict=True))
        kind = (second == EMPTY).view(np.uint8) << np.uint8(1) | (second == first).view(np.uint8)
        return at, second, first, self.places + kind.astype(np.int64)

    def learn(self, steps: np.ndarray, start: int, end: int, at: list[np.ndarray], place: np.ndarray, outcome: np.ndarray) -> None:
        """Take in the ids from step `start` to `end`, where their contexts are remembered and which prediction was right."""
        self.counts += np.bincount((place * 4 + outcome).reshape(-1), minlength=self.counts.size).reshape(-1, 4)
        for table, slot in zip(self.tables, at, strict=True):
            table[slot] = steps[start:end]  # of ids that followed one context the last one stays
        self.weigh()
        if end & end - 1 == 0:
            self.shares = Shares(steps[:end])


class Shares:
    """The ids of each block so far in order, each with the place of its first copy and how many there are."""

    def __init__(self, history: np.ndarray):
        ids = np.sort(np.ascontiguousarray(history.T), axis=1)
        blocks, self.size = ids.shape
        self.bits = max(self.size.bit_length() - 1, 0)  # the size is a power of two, or zero
        new = np.ones(ids.shape, bool)
        np.not_equal(ids[:, 1:], ids[:, :-1], out=new[:, 1:])
        starts = np.flatnonzero(new)
        copies = np.diff(starts, append=ids.size)
        runs = ids.reshape(-1)[starts].astype(np.uint64) << _WORD | ((starts & self.size - 1) << 16 | copies).astype(np.uint64)
        self.runs = np.repeat(runs, copies).reshape(blocks, self.size)

    def find(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The run of each of `ids` (by step and block), or that of another id where it is not there.

        `places` has room for a number per id of the vocabulary; what it holds from other blocks does no harm.
        """
        numbers, found = np.arange(self.size), np.empty(ids.shape[::-1], np.uint64)
        for own, wanted, out in zip(self.runs, np.ascontiguousarray(ids.T), found, strict=True):
            places[(own >> _WORD).view(np.int64)] = numbers
            own.take(places.take(wanted), out=out, mode="clip")
        return np.ascontiguousarray(found.T)


def first_and_copies(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> _U(16) & _U(0xFFFF), runs & _U(0xFFFF)


class Encoder:
    """Range coder of many blocks: `low` and `width` of what is still open, and the words already fixed."""

    def __init__(self, blocks: int, length: int):
        self.low, self.width = np.zeros(blocks, np.uint64), np.full(blocks, ~_U(0))
        self.words, self.used = np.zeros((blocks, length * 2 + 3), np.uint64), np.zeros(blocks, np.int64)
        self.lanes = np.arange(blocks)

    def narrow(self, lanes: np.ndarray | None, begin: np.ndarray, share: np.ndarray, unit: np.ndarray) -> None:
        """Keep the part from `begin`, `share` units long, of the given blocks or of all."""
        old = self.low if lanes is None else self.low[lanes]
        low, width = old + unit * begin, unit * share
        lanes_of = self.lanes if lanes is None else lanes
        carried, small = (low < old).nonzero()[0], (width < 1 << 32).nonzero()[0]
        if len(carried):
            at = lanes_of[carried]
            self.words[at, self.used[at] - 1] += _U(1)
        if len(small):
            at = lanes_of[small]
            self.words[at, self.used[at]] = low[small] >> _WORD
            self.used[at] += 1
            low[small] <<= _WORD
            width[small] <<= _WORD
        if lanes is None:
            self.low, self.width = low, width
        else:
            self.low[lanes], self.width[lanes] = low, width

    def finish(self) -> list[bytes]:
        self.words[self.lanes, self.used], self.words[self.lanes, self.used + 1] = self.low >> _WORD, self.low & _U(0xFFFFFFFF)
        for k in range(int(self.used.max(initial=0)), 0, -1):  # pass carries on to the word before
            self.words[:, k - 1] += self.words[:, k] >> _WORD
        words = self.words.astype("<u4")
        return [words[k, :n + 2].tobytes() for k, n in enumerate(self.used.tolist())]


def encode_blocks(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Code blocks of equal length, given as rows of `ids`, all below `vocabulary`."""
    blocks, length = ids.shape
    steps = np.zeros((length + 2, blocks), np.uint32)
    steps[2:] = ids.T
    model, coder, curve = Model(blocks), Encoder(blocks, length), _U(new_id_groups(vocabulary) << _GROUP_BITS)
    places = np.zeros(vocabulary, np.int64)
    for start, end in pairwise(min(n, length) for n in SWEEPS):
        if start == end:
            break
        own = steps[start + 2:end + 2]
        at, second, first, place = model.look_up(steps[start:end], steps[start + 1:end + 1])
        outcome = np.full(own.shape, NEW)
        if model.shares.size:
            runs = model.shares.find(own, places)
            outcome[runs >> _WORD == own] = ORDER_0
        outcome[own == first] = ORDER_1
        outcome[own == second] = ORDER_2
        edges, edge, bits = model.edges.reshape(-1), outcome * model.edges.shape[1] + place, _U(model.shares.bits)
        begin, share = edges.take(edge), edges.take(edge + model.edges.shape[1])
        share -= begin
        begin <<= bits
        if model.shares.size:  # an id's part of the part for order 0
            first_copy, copies = first_and_copies(runs)
            known = outcome == ORDER_0
            begin += share * first_copy * known
            share *= np.where(known, copies, _U(model.shares.size))
        step_of, new = (outcome == NEW).nonzero()
        new_begin, new_share = new_id_parts(own[step_of, new])
        cuts = np.searchsorted(step_of, np.arange(end - start + 1)).tolist()
        for step, (a, b) in enumerate(pairwise(cuts)):
            coder.narrow(None, begin[step], share[step], coder.width >> _U(_SHARE_BITS) + bits)
            if a < b:
                coder.narrow(new[a:b], new_begin[a:b], new_share[a:b], coder.width[new[a:b]] // curve)
        if end < length:
            model.learn(steps[2:], start, end, at, place, outcome)
    return [struct.pack(HEAD, length, zlib.crc32(data), len(data) // 4) + data for data in coder.finish()]


def decode_blocks(data: list[bytes], vocabulary: int) -> np.ndarray:
    """The ids of blocks of equal length, coded with the same `vocabulary`."""
    heads = [struct.unpack_from(HEAD, block) for block in data]
    for block, (_, checksum, _) in zip(data, heads, strict=True):
        if zlib.crc32(block[struct.calcsize(HEAD):]) != checksum:
            raise BlockError("a block doesn't match its checksum")
    blocks, length = len(data), heads[0][0]
    words = np.zeros((blocks, max(n for _, _, n in heads)), np.uint64)
    for k, (block, (_, _, n)) in enumerate(zip(data, heads, strict=True)):
        words[k, :n] = np.frombuffer(block, "<u4", n, struct.calcsize(HEAD))
    model, curve = Model(blocks), _U(new_id_groups(vocabulary) << _GROUP_BITS)
    code, width = words[:, 0] << _WORD | words[:, 1], np.full(blocks, ~_U(0))
    next_word, words = np.arange(blocks) * words.shape[1] + 2, words.reshape(-1)
    steps = np.zeros((length + 2, blocks), np.uint32)
    everyone = np.arange(blocks)

    def narrow(lanes: np.ndarray, rest: np.ndarray, size: np.ndarray) -> None:
        """Read on where little of the width is left."""
        small = (size < 1 << 32).nonzero()[0]
        if len(small):
            at = lanes[small]
            rest[small] = rest[small] << _WORD | words[next_word[at]]
            next_word[at] += 1
            size[small] <<= _WORD

    for start, end in pairwise(min(n, length) for n in SWEEPS):
        if start == end:
            break
        edges, runs, size, seen = model.edges.reshape(-1), model.shares.runs.reshape(-1), model.shares.size, []
        bits, kinds = _U(model.shares.bits), model.edges.shape[1]
        for step in range(start, end):
            at, second, first, place = model.look_up(steps[step], steps[step + 1])
            unit = width >> _U(_SHARE_BITS) + bits
            target = code // unit
            part = target >> bits
            outcome = (part >= edges.take(place + kinds)).view(np.uint8) + (part >= edges.take(place + 2 * kinds)) + (part >= edges.take(place + 3 * kinds))
            edge = outcome * np.int64(kinds) + place
            begin, share = edges.take(edge), edges.take(edge + kinds)
            share -= begin
            begin <<= bits
            own = np.where(outcome == ORDER_2, second, first)
            if size:
                known = (outcome == ORDER_0).nonzero()[0]
                each, before = share[known], begin[known]
                found = runs.take(known * size + ((target[known] - before) // each).astype(np.int64))
                first_copy, copies = first_and_copies(found)
                own[known] = found >> _WORD
                share <<= bits
                begin[known], share[known] = before + each * first_copy, each * copies
            code, width = code - unit * begin, unit * share
            narrow(everyone, code, width)
            new = (outcome == NEW).nonzero()[0]
            if len(new):
                rest, unit = code[new], width[new] // curve
                own[new], begin, share = new_ids_at(rest // unit)
                rest, left = rest - unit * begin, unit * share
                narrow(new, rest, left)
                code[new], width[new] = rest, left
            steps[step + 2] = own
            if end < length:
                seen.append((*at, place, outcome))
        if end < length:
            *at, place, outcome = (np.stack(column) for column in zip(*seen, strict=True))
            model.learn(steps[2:], start, end, at, place, outcome)
    return np.ascontiguousarray(steps[2:].T)
