"""Compile a BPE tokenizer into a deterministic transducer that counts tokens.

The transducer consumes characters. A state holds the type of run the tokenizer's split pattern is
matching, plus the pending suffix of that run whose tokenization could still change. Each transition
emits the number of tokens it finalizes. Lowercasing and byte-level encoding are built into the
transitions. The state space is finite but too large to enumerate, so, as in a lazy DFA regex engine,
transitions are compiled on first use and the state cache is cleared when it is full.
"""

import json
import re
import unicodedata
from itertools import pairwise
from os.path import commonprefix

from tokenizers import Tokenizer, normalizers

# The pre-tokenizer split pattern that the state machine implements.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_OPENINGS = {contraction[:2] for contraction in _CONTRACTIONS}

# A state name is the run type followed by the run's pending symbols.
_SPACE, _LETTERS, _NUMBER, _OTHER, _APOSTROPHE = "SLNOA"
START = _SPACE

_MAX_STATES = 300_000


def require_supported(definition: str) -> None:
    """Raise unless the tokenizer is lowercasing byte-level BPE with an end-of-word suffix and ``_SPLIT_PATTERN``."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    step_types = [
        step["type"]
        for step in (config["normalizer"] or {}).get("normalizers", []) + pre_tokenizers
    ]
    if not (
        step_types == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _SPLIT_PATTERN}
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE with word ends can be compiled."
        )


class _State:
    """``moves`` maps a character to (next state, token count); ``closing`` counts the tokens flushed at a word end."""

    __slots__ = ("name", "closing", "moves")

    def __init__(self, name: str, closing: int) -> None:
        self.name = name
        self.closing = closing
        self.moves: dict[str, tuple[_State, int]] = {}


class CountingTransducer:
    """Token counter for a tokenizer that passes ``require_supported``. State names are stable across processes."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = model["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        stripped_tokens = {
            token.removesuffix(self._word_end) for token in model["vocab"]
        }
        self._token_starts = {
            token[:end] for token in stripped_tokens for end in range(1, len(token) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._alphabet: dict[str, list[tuple[str, str]]] = {}
        self._states: dict[str, _State] = {}

    def prepare(self, text: str) -> tuple[str, int]:
        """Replace special tokens with spaces, and return the NFC-normalized text and the special token count."""
        text, n_special = self._special.subn(" ", text)
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        ), n_special

    def run(self, name: str, text: str) -> tuple[str, int]:
        """Consume ``text`` from the named state, and return the final state's name and the emitted token count."""
        state, total = self._state(name), 0
        for character in text:
            state, emitted = state.moves.get(character) or self._compile(
                state, character
            )
            total += emitted
        return state.name, total

    def finish(self, name: str, text: str) -> int:
        """Consume ``text`` from the named state, flush pending symbols as at a word end, and return the token count."""
        name, emitted = self.run(name, text)
        return emitted + self._state(name).closing

    def _state(self, name: str) -> _State:
        if name not in self._states:
            if len(self._states) >= _MAX_STATES:
                while self._states:
                    self._states.popitem()[1].moves.clear()
            self._states[name] = _State(name, self._closing(name))
        return self._states[name]

    def _compile(self, state: _State, character: str) -> tuple[_State, int]:
        if character not in self._alphabet:
            self._alphabet[character] = [
                self._spell(normalized)
                for normalized in self._normalizer.normalize_str(character)
            ]
        name, total = state.name, 0
        for kind, symbols in self._alphabet[character]:
            name, emitted = self._advance(name, kind, symbols)
            total += emitted
        transition = state.moves[character] = self._state(name), total
        return transition

    def _spell(self, character: str) -> tuple[str, str]:
        """Get a character's class and byte symbols from the tokenizer, as Python's Unicode tables may differ."""
        pre_tokenize = self._splitter.pre_tokenize_str
        if not (pieces := pre_tokenize(character)):
            return _SPACE, ""
        kind = (
            _LETTERS
            if len(pre_tokenize(f"a{character}")) == 1
            else _OTHER if len(pre_tokenize(f"!{character}")) == 1 else _NUMBER
        )
        return kind, pieces[0][0]

    def _advance(self, name: str, kind: str, symbols: str) -> tuple[str, int]:
        run_type, pending, emitted = name[0], name[1:], 0
        if run_type == _APOSTROPHE:
            if pending + symbols in _CONTRACTIONS:
                return START, self._closing(_OTHER + pending + symbols)
            if symbols and pending + symbols in _OPENINGS:
                return name + symbols, 0
            run_type, pending, emitted = (
                (_OTHER, pending, 0) if pending == "'" else (_LETTERS, pending[1:], 1)
            )
        if kind != run_type or kind == _NUMBER:
            emitted += self._closing(run_type + pending)
            run_type = _APOSTROPHE if symbols == "'" else kind
            pending = ""
        finalized = self._settled(pending + symbols)
        return run_type + (pending + symbols).removeprefix(
            "".join(finalized)
        ), emitted + len(finalized)

    def _settled(self, pending: str) -> list[str]:
        """Return the leading tokens of a run that further input cannot change.

        The token covering the last symbol must start at an offset where the rest of ``pending`` is a
        vocabulary prefix, and everything before that offset merges independently. The leading tokens
        common to all candidate offsets are final.
        """
        if pending in self._token_starts:
            return []
        offsets = [
            offset
            for offset in range(len(pending))
            if pending[offset:] in self._token_starts
        ]
        return list(
            commonprefix([self._merged(list(pending[:offset])) for offset in offsets])
        )

    def _closing(self, name: str) -> int:
        """Count the pending tokens flushed when a run ends. An incomplete contraction yields one token per symbol."""
        pending = name[1:]
        if name[0] == _APOSTROPHE or len(pending) < 2:
            return len(pending)
        return len(self._merged([*pending[:-1], pending[-1] + self._word_end]))

    def _merged(self, symbols: list[str]) -> list[str]:
        ranks = self._ranks
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]:
            index = min(candidates)[1]
            symbols[index] += symbols.pop(index + 1)
        return symbols
