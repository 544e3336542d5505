"""Byte-pair encoding as a finite-state transducer, and decoding through a UTF-8 state machine.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer can therefore
hypothesise token boundaries and validate each token against the previous one. The deterministic form
tracks all active hypotheses at once and emits their common prefix of tokens.
"""

from __future__ import annotations

import marshal
from array import array
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

# (ids of completed tokens not yet emitted, last completed token, bytes read since that token)
Hypothesis = tuple[tuple[int, ...], bytes, bytes]

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_END_SYMBOL = 256
_N_SYMBOLS = 257
_ARCS_PER_STATE = 3
_PIECES_PER_BATCH = 1 << 15
_START_STATE: tuple[Hypothesis, ...] = (((), b"", b""),)


class MergeTable:
    """A ranked byte-level vocabulary and the merge rule that produces each token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        for token in sorted(ranks, key=ranks.get):
            for left, right in (
                (token[:split], token[split:]) for split in range(1, len(token))
            ):
                if (
                    self._is_made(left)
                    and self._is_made(right)
                    and not self._merges_inside(left, right)
                ):
                    self.halves[token] = left, right
                    break
            if not self._is_made(token):
                raise ValueError(f"no merge of lower-ranked tokens makes {token!r}")
        self.prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Return whether encoding `left + right` yields exactly these two tokens."""
        return left + right not in self.halves and not self._merges_inside(left, right)

    def _is_made(self, token: bytes) -> bool:
        return len(token) <= 1 or token in self.halves

    def _merges_inside(self, left: bytes, right: bytes) -> bool:
        """Undo both tokens' merges, latest first, to check whether a merge across their boundary takes priority."""
        ranks, halves = self.ranks, self.halves
        while left in halves or right in halves:
            # When two merges have the same rank, the left one is applied first.
            if right not in halves or (left in halves and ranks[left] > ranks[right]):
                rank_limit, left = ranks[left], halves[left][1]
            else:
                rank_limit = ranks[right] + 1
                right = halves[right][0]
            if (merged := left + right) in halves and ranks[merged] < rank_limit:
                return True
        return False


class Transducer:
    """A lazily built deterministic BPE transducer. Its state cache is reset when it exceeds `max_states`.

    Each state is a set of hypotheses. A hypothesis is pruned once its partial token is not a prefix of
    any token, so the lookahead before emitting a token depends on the vocabulary, not the input length.
    Arcs are stored in flat arrays so that each step can be vectorised across many pieces.
    """

    def __init__(self, merges: MergeTable, max_states: int = 400_000):
        self._merges = merges
        self._max_states = max_states
        self._forget()

    def encode(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Encode each piece to token ids in a single pass, without backtracking."""
        batch_starts = range(0, len(pieces) or 1, _PIECES_PER_BATCH)
        return pa.concat_arrays(
            [
                self._run(pieces[start : start + _PIECES_PER_BATCH])
                for start in batch_starts
            ]
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Consume one symbol in each state. The start state is 0.

        Returns the next states, the number of ids emitted by each transition, and the concatenated ids.
        """
        if (
            len(self._states) > self._max_states
            or len(self._targets) > _ARCS_PER_STATE * self._max_states
        ):
            active_states = [self._states[state] for state in states.tolist()]
            self._forget()
            states = np.array(
                [self._number(serialized) for serialized in active_states]
            )
        keys = states * _N_SYMBOLS + symbols
        arcs = self._arcs.get(keys)
        if (is_new := arcs < 0).any():
            for key in np.unique(keys[is_new]).tolist():
                self._add_arc(key)
            arcs[is_new] = self._arcs.get(keys[is_new])
        targets, offsets, ids = (
            np.frombuffer(table, np.int32)
            for table in (self._targets, self._bounds, self._ids)
        )
        counts = offsets[arcs + 1] - offsets[arcs]
        base_indices = np.repeat(offsets[arcs + 1] - counts.cumsum(), counts)
        return targets[arcs], counts, ids[base_indices + np.arange(len(base_indices))]

    def _run(self, pieces: Sequence[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, pieces), np.int64)
        symbols = np.insert(
            np.frombuffer(b"".join(pieces), np.uint8).astype(np.int32),
            lengths.cumsum(),
            _END_SYMBOL,
        )
        offsets = np.append(0, (lengths + 1).cumsum())
        # A piece never has more ids than bytes, so its ids fit in its own slice of the output buffer.
        read_pos = offsets[:-1]
        write_pos = offsets[:-1]
        output = np.full(len(symbols), -1, np.int32)
        states = np.zeros(len(pieces), np.int32)
        while len(read_pos):
            states, counts, ids = self.step(states, symbols[read_pos])
            write_pos = write_pos + counts
            output[
                np.repeat(write_pos - counts.cumsum(), counts) + np.arange(len(ids))
            ] = ids
            is_active = symbols[read_pos] != _END_SYMBOL
            read_pos = read_pos[is_active] + 1
            write_pos = write_pos[is_active]
            states = states[is_active]
        filled_indices = np.flatnonzero(output >= 0)
        return pa.ListArray.from_arrays(
            filled_indices.searchsorted(offsets), output[filled_indices]
        )

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._arcs = _IntHashTable(
            _ARCS_PER_STATE * self._max_states + _PIECES_PER_BATCH
        )
        # Arc n leads to state `_targets[n]` and emits `_ids[_bounds[n] : _bounds[n + 1]]`.
        self._targets, self._bounds, self._ids = array("i"), array("i", [0]), array("i")
        self._number(marshal.dumps(_START_STATE, 2))

    def _add_arc(self, key: int) -> None:
        state, symbol = divmod(key, _N_SYMBOLS)
        hypotheses, emitted = self._advance(marshal.loads(self._states[state]), symbol)
        self._arcs.put(key, len(self._targets))
        self._targets.append(self._number(marshal.dumps(hypotheses, 2)))
        self._ids.extend(emitted)
        self._bounds.append(len(self._ids))

    def _number(self, serialized: bytes) -> int:
        state_id = self._numbers.setdefault(serialized, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialized)
        return state_id

    def _advance(
        self, hypotheses: tuple[Hypothesis, ...], symbol: int
    ) -> tuple[tuple[Hypothesis, ...], tuple[int, ...]]:
        ranks = self._merges.ranks
        prefixes = self._merges.prefixes
        # The input so far has a unique encoding, so exactly one hypothesis can complete its token here.
        completed_ids, token = (), b""
        for ids, prev, partial in hypotheses:
            if (
                partial
                and partial in ranks
                and (not prev or self._merges.may_follow(prev, partial))
            ):
                completed_ids = (*ids, ranks[partial])
                token = partial
                break
        if symbol == _END_SYMBOL:
            return _START_STATE, completed_ids
        byte = _SINGLE_BYTES[symbol]
        active = [
            (ids, prev, partial + byte)
            for ids, prev, partial in hypotheses
            if partial and partial + byte in prefixes
        ]
        n_common = len(completed_ids)
        for ids, _, _ in active:
            while ids[:n_common] != completed_ids[:n_common]:
                n_common -= 1
        active.append((completed_ids, token, byte))
        if n_common:
            active = [(ids[n_common:], prev, partial) for ids, prev, partial in active]
        return tuple(active), completed_ids[:n_common]


class _IntHashTable:
    """A linear-probing hash table for up to `capacity` non-negative keys.

    It uses far less memory than a dict and supports vectorised lookups.
    """

    def __init__(self, capacity: int):
        self._keys, self._numbers = np.full((2, 2 * capacity + 1), -1, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._home(keys.astype(np.int64))
        unresolved = np.arange(len(keys))
        while len(unresolved):
            stored_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys != keys[unresolved]) & (stored_keys >= 0)
            ]
            slots[unresolved] -= 1
        return self._numbers[slots]

    def put(self, key: int, value: int) -> None:
        slot = self._home(key)
        while self._keys[slot] >= 0:
            slot -= 1
        self._keys[slot], self._numbers[slot] = key, value

    def _home(self, keys):
        return keys * 2654435761 % len(self._keys)


_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Well-formed UTF-8 per the Unicode standard: continuation bytes, and the lead bytes that restrict the second byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


def utf8_step(pending: bytes, data: bytes) -> tuple[bytes, bytes]:
    """Consume `data` after the incomplete character `pending`. Return the new pending bytes and valid UTF-8 output."""
    output = b""
    for byte in data:
        expected = (
            _SECOND_BYTE_RANGES.get(pending[0], _CONTINUATION_BYTES)
            if len(pending) == 1
            else _CONTINUATION_BYTES
        )
        if pending and byte not in expected:
            pending, output = b"", output + _REPLACEMENT_BYTES
        pending += _SINGLE_BYTES[byte]
        lead = pending[0]
        if 0x80 <= lead < 0xC2 or lead > 0xF4:
            pending, output = b"", output + _REPLACEMENT_BYTES
        elif len(pending) == 1 + (lead >= 0xC2) + (lead >= 0xE0) + (lead >= 0xF0):
            pending, output = b"", output + pending
    return pending, output


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering the bytes of an incomplete character.

    Ill-formed bytes and unknown ids become U+FFFD. Tokens made of complete characters leave the state
    machine in its start state, so they are copied directly and only the rest go through `utf8_step`.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = np.full(max(ranks.values()) + 2, _REPLACEMENT_BYTES, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        is_complete = [
            bool(token) and token.decode(errors="ignore").encode() == token
            for token in self._tokens
        ]
        self._is_partial = ~np.array(is_complete)
        self._step = lru_cache(1 << 16)(utf8_step)
        self._pending = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return the characters completed by `ids`. If `final`, flush the buffer so that a new text can start."""
        ids = np.clip(ids, -1, len(self._tokens) - 1)
        parts = self._tokens[ids].tolist()
        is_partial = self._is_partial[ids]
        # Also check the token after a partial one, since bytes may still be pending.
        for i in np.flatnonzero(is_partial | np.append(True, is_partial)[:-1]).tolist():
            if self._pending or is_partial[i]:
                self._pending, parts[i] = self._step(self._pending, parts[i])
        if final and self._pending:
            self._pending = b""
            parts.append(_REPLACEMENT_BYTES)
        return b"".join(parts).decode()
