"""Compile a SentencePiece BPE model into a deterministic transducer that counts tokens.

The transducer reads UTF-8 bytes. Its state is the text suffix whose tokenization may still change,
and each transition emits the number of tokens it finalises. A token is final once every possible
continuation preserves the boundary after it. Text after such a boundary is tokenized
independently, so the state does not need to store anything before it.
"""

import codecs
from itertools import accumulate, pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

START_STATE = 0
_SPACE_MARKER = "▁"
_LOW_32_BIT_MASK = 0xFFFFFFFF
_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Texts whose token counts differ for other model types and for models with a normaliser.
_PROBE_TEXTS = ("unbelievably  Tokenized ", "ﬁＡ\t½\n", "\U000e0041\x00", "12345 é")


class _TransitionTable:
    """A hash table from non-negative integers to integers, with vectorised lookups."""

    def __init__(self, bits: int = 16):
        self._bits, self._size = bits, 0
        self._keys, self._values = np.full((2, 1 << bits), -1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if it is missing."""
        return self._values.take(self._slots(keys))

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already present."""
        if 4 * (self._size + len(keys)) > len(self._keys):
            occupied = self._keys >= 0
            keys = np.append(keys, self._keys[occupied])
            values = np.append(values, self._values[occupied])
            self.__init__((4 * len(keys)).bit_length())
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's existing slot or insertion slot by linear probing."""
        slots = (
            keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> 64 - self._bits
        ).view(np.int64)
        probing = np.flatnonzero(self._keys.take(slots) != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots


class CountingTransducer:
    """A token counter that compiles transitions lazily, since a corpus reaches few of its states."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_token_checks)
        }
        self._growing = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        self.forget()
        if any(
            self._count_alone(text) != len(processor.encode(text))
            for text in _PROBE_TEXTS
        ):
            raise ValueError(
                "expected a BPE model with byte fallback and no normalisation"
            )

    def __len__(self) -> int:
        return len(self._pending)

    def forget(self) -> None:
        """Clear all compiled states, invalidating their ids."""
        self._pending, self._numbers, self._final = [b""], {b"": START_STATE}, [0]
        self._table = _TransitionTable()
        self._known_cuts = {}

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte and return the next states and emitted token counts."""
        keys = states << 8 | symbols
        transitions = self._table.get(keys)
        if transitions.min() < 0:
            missing_keys = np.unique(keys[transitions < 0])
            self._table.add(
                missing_keys,
                np.array([self._compile(key) for key in missing_keys.tolist()]),
            )
            transitions = self._table.get(keys)
        return transitions >> 32, transitions & _LOW_32_BIT_MASK

    def final_counts(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens left to emit if the text ends in each state."""
        return np.array([self._final[state] for state in states.tolist()], np.int64)

    def _compile(self, key: int) -> int:
        """Compile a (state, byte) key to its next state (high 32 bits) and token count (low 32)."""
        pending = self._pending[key >> 8] + bytes([key & 255])
        text, n_consumed = codecs.utf_8_decode(pending, "ignore", False)
        text = text.replace(" ", _SPACE_MARKER)
        # The next character's token starts at the end, or at a suffix that is a prefix of a piece.
        boundaries = self._cuts(text)
        stable_boundaries = set(boundaries)
        for start in range(len(text)):
            if text[start:] in self._growing:
                stable_boundaries.intersection_update(self._cuts(text[:start]))
        boundary = max(stable_boundaries)
        next_state = self._number(text[boundary:], pending[n_consumed:])
        return next_state << 32 | self._tokens(text[:boundary])

    def _number(self, text: str, undecoded_bytes: bytes) -> int:
        pending = text.encode() + undecoded_bytes
        if pending not in self._numbers:
            self._numbers[pending] = len(self)
            self._pending.append(pending)
            self._final.append(self._tokens(text))
        return self._numbers[pending]

    def _cuts(self, text: str) -> tuple[int, ...]:
        """Return a short text's BPE token boundaries, merging by highest score, leftmost on ties."""
        if text not in self._known_cuts:
            pieces, scores = list(text), self._scores
            while merges := [
                (-scores[pair], i)
                for i, pair in enumerate(map(str.__add__, pieces, pieces[1:]))
                if pair in scores
            ]:
                _, i = min(merges)
                pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            self._known_cuts[text] = tuple(accumulate(map(len, pieces), initial=0))
        return self._known_cuts[text]

    def _tokens(self, text: str) -> int:
        pieces = (text[start:end] for start, end in pairwise(self._cuts(text)))
        return sum(
            1 if piece in self._scores else len(piece.encode()) for piece in pieces
        )

    def _count_alone(self, text: str) -> int:
        state, total = np.full(1, START_STATE), 0
        for symbol in np.frombuffer(f" {text}".encode(), np.uint8):
            state, emitted = self.step(state, symbol)
            total += int(emitted[0])
        return total + int(self.final_counts(state)[0])
