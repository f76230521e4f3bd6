"""Restore obfuscated words with a noisy-channel model.

A text is modelled as a lattice in which each character has several candidates: itself, a letter it resembles, the
empty string if it is an inserted separator, or fewer copies if it is repeated. Each candidate has a channel cost, and
Viterbi decoding finds the path that minimises channel cost plus language-model surprisal. The model resets its context
at word boundaries, so a text is split into independent chunks and each distinct chunk is decoded once. Whitespace ends
a chunk unless it lies between very short fragments, or the model prefers its two sides as one word. Most chunks have
only one candidate, and a vectorised check filters them out before decoding.
"""

import math
import re
import string
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aircast.llm.batches import ChunkCache, ChunkedTexts, to_code_points, to_byte_buffer
from aircast.llm.char_model import ORDER, surprise, surprises

# Maps each digit or symbol to the letters it may represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
SEPARATORS = " \t\n\v\f\r*-./_~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
# Symbols treated as plain punctuation when no letter or digit follows.
TRAILING_PUNCTUATION = "!(*|"

# Channel costs, as negative log probabilities: for a literal symbol, for each type of edit, and for the prior that a
# chunk is obfuscated.
SYMBOL_COST = 2.0
LEET_COST = 2.5
SEPARATOR_COST = 2.5
REPEAT_COST = 1.0
OBFUSCATION_COST = 4.0

_SEGMENT_PATTERN = re.compile(r"(?s)(?P<plain>(?:([^\W\d_])(?!\2))+)|(.)\3*")
_WORD_CHARACTER = r"[\pL\pN_]"
_OBFUSCATION_PATTERN = "|".join(
    [
        f"[{re.escape(''.join(symbol for symbol in LEETSPEAK if symbol not in TRAILING_PUNCTUATION))}]",
        f"[{re.escape(TRAILING_PUNCTUATION)}]{_WORD_CHARACTER}",
        f"{_WORD_CHARACTER}[{re.escape(SEPARATORS + TRAILING_PUNCTUATION)}]+{_WORD_CHARACTER}",
    ]
)
_LAST_WORD_CHARACTER = re.compile(r"(?s).*[^\W_]")
_AMBIGUOUS_CODE_POINTS = [
    ord(symbol) for symbol, letters in LEETSPEAK.items() if len(letters) > 1
]
_MAX_FRAGMENT_BYTES = 2
_CONTEXT_LENGTH = ORDER - 1
_PAIR_BATCH_SIZE = 2**15
_CACHE_SIZE = 2**17

Candidates = tuple[tuple[str, float], ...]
Lattice = list[Candidates]


class Deobfuscator:
    """Decodes the text batches of one task using the n-gram `counts` of a character language model."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._surprise = lru_cache(_CACHE_SIZE)(partial(surprise, counts))
        self._stutters = lru_cache(_CACHE_SIZE)(self._is_stutter)
        self._decoded = ChunkCache(self._decode_chunks, pa.string())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, in lower case."""
        padded_texts = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", "\n"
        )
        data, offsets = to_byte_buffer(padded_texts)
        chunks = ChunkedTexts(data, offsets, self._firm_breaks(data, offsets))
        needs_decoding = pa.array(self._in_doubt(chunks.distinct))
        decoded = self._decoded.results(chunks.distinct.filter(needs_decoding))
        restored_chunks = pc.replace_with_mask(
            chunks.distinct.cast(pa.string()), needs_decoding, decoded
        )
        joined = pc.binary_join(
            chunks.per_text(restored_chunks, slice(0, len(texts))), ""
        )
        return pc.utf8_slice_codeunits(joined, 1, -1)

    def _firm_breaks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the whitespace that is a definite word boundary. Lattice decoding resolves the rest."""
        is_boundary = _find_chunk_boundaries(data)
        is_boundary[offsets[:-1]] = True
        chunks = ChunkedTexts(data, offsets, is_boundary)
        starts = np.flatnonzero(is_boundary)
        fragments = pc.utf8_trim(chunks.distinct, SEPARATORS)
        fragment_ids = pa.array(np.arange(len(fragments), dtype=np.int32))
        codes = chunks.per_text(
            fragment_ids, slice(0, len(offsets) - 1)
        ).values.to_numpy()
        non_empty = np.flatnonzero((pc.binary_length(fragments).to_numpy() > 0)[codes])
        merge_indices = np.flatnonzero(self._better_joined(fragments, codes[non_empty]))
        left_starts = starts[non_empty[merge_indices]]
        right_starts = starts[non_empty[merge_indices + 1]]
        same_text = np.searchsorted(
            offsets, left_starts, side="right"
        ) == np.searchsorted(offsets, right_starts, side="right")
        for left, right in zip(
            left_starts[same_text].tolist(), right_starts[same_text].tolist()
        ):
            is_boundary[left + 1 : right + 1] = False
        return is_boundary

    def _better_joined(self, fragments: pa.Array, codes: np.ndarray) -> np.ndarray:
        """Return, for each adjacent pair in `codes`, whether the model prefers its fragments merged into one word.

        Only characters within one context length of the boundary matter, so the fragments may have any length.
        Leetspeak symbols are replaced with their first candidate letter, then with their second, and so on.
        """
        left_codes, right_codes = codes[:-1], codes[1:]
        reversed_suffixes = _get_padded_prefixes(pc.utf8_reverse(fragments))
        prefixes = _get_padded_prefixes(pc.utf8_rtrim(fragments, TRAILING_PUNCTUATION))
        should_merge = self._joining_pays(
            _decode_leetspeak(reversed_suffixes, 0)[:, ::-1],
            _decode_leetspeak(prefixes, 0),
            left_codes,
            right_codes,
        )
        is_ambiguous = np.isin(
            np.hstack([reversed_suffixes, prefixes]), _AMBIGUOUS_CODE_POINTS
        ).any(axis=1)
        ambiguous_pairs = np.flatnonzero(
            is_ambiguous[left_codes] | is_ambiguous[right_codes]
        )
        unique_codes, inverse = np.unique(
            [left_codes[ambiguous_pairs], right_codes[ambiguous_pairs]],
            return_inverse=True,
        )
        for letter_index in range(1, max(map(len, LEETSPEAK.values()))):
            decoded_suffixes = _decode_leetspeak(
                reversed_suffixes[unique_codes], letter_index
            )[:, ::-1]
            decoded_prefixes = _decode_leetspeak(prefixes[unique_codes], letter_index)
            should_merge[ambiguous_pairs] |= self._joining_pays(
                decoded_suffixes, decoded_prefixes, *inverse.reshape(2, -1)
            )
        return should_merge

    def _joining_pays(
        self,
        suffixes: np.ndarray,
        prefixes: np.ndarray,
        left_codes: np.ndarray,
        right_codes: np.ndarray,
    ) -> np.ndarray:
        """Return whether merging `suffixes[left_codes]` with `prefixes[right_codes]` saves more than its channel cost."""
        surprisal = partial(surprises, self._counts)
        should_merge = np.zeros(len(left_codes), bool)
        word_end_costs = surprisal(
            np.pad(suffixes, ((0, 0), (0, 1)), constant_values=ord(" "))
        )
        word_starts = np.pad(prefixes, ((0, 0), (1, 0)), constant_values=ord(" "))
        word_start_costs = sum(
            surprisal(word_starts[:, : i + 1]) * (word_starts[:, i] > 0)
            for i in range(1, ORDER)
        )
        for start in range(0, len(left_codes), _PAIR_BATCH_SIZE):
            left = left_codes[start : start + _PAIR_BATCH_SIZE]
            right = right_codes[start : start + _PAIR_BATCH_SIZE]
            gain = (
                word_end_costs[left]
                + word_start_costs[right]
                - SEPARATOR_COST
                - OBFUSCATION_COST
            )
            candidate_pairs = np.flatnonzero(gain > 0)
            merged = np.hstack(
                [suffixes[left[candidate_pairs]], prefixes[right[candidate_pairs]]]
            )
            gain = gain[candidate_pairs]
            for i in range(_CONTEXT_LENGTH):
                active = np.flatnonzero(
                    (gain > 0) & (merged[:, i + _CONTEXT_LENGTH] > 0)
                )
                gain[active] -= surprisal(merged[active, i : i + ORDER])
            should_merge[start + candidate_pairs] = gain > 0
        return should_merge

    def _in_doubt(self, chunks: pa.Array) -> np.ndarray:
        """Return a mask of possibly obfuscated chunks. Each starts with whitespace, so no repeat spans two chunks."""
        needs_decoding = np.array(
            pc.match_substring_regex(chunks, _OBFUSCATION_PATTERN)
        )
        code_points = np.pad(to_code_points(chunks), (0, 1), constant_values=ord(" "))
        repeat_positions = np.flatnonzero(code_points[:-2] == code_points[1:-1])
        windows = (
            code_points[repeat_positions[:, None] + np.arange(-1, 3)]
            .clip(min=ord(" "))
            .view("<U4")
            .ravel()
        )
        suspect_positions = repeat_positions[
            np.fromiter(map(self._stutters, windows.tolist()), bool)
        ]
        needs_decoding[
            np.searchsorted(
                np.cumsum(pc.utf8_length(chunks)), suspect_positions, side="right"
            )
        ] = True
        return needs_decoding

    def _is_stutter(self, window: str) -> bool:
        """Return whether the middle of a four-character window is a tripled letter or an improbable doubled one."""
        if not window[1].isalpha():
            return False
        return (
            window[3] == window[1]
            or self.read(window[:2], window[2:])[0] > OBFUSCATION_COST + REPEAT_COST
        )

    def _decode_chunks(self, chunks: list[str]) -> list[str]:
        return list(map(self._decode, chunks))

    def _decode(self, chunk: str) -> str:
        lattice = build_lattice(chunk)
        literal_cost = self.read(" ", f"{chunk} ")[0] + sum(
            candidates[0][1] for candidates in lattice
        )
        return self.viterbi(lattice, below=literal_cost - OBFUSCATION_COST)[1] or chunk

    def viterbi(
        self, lattice: Lattice, below: float = math.inf
    ) -> tuple[float, str | None]:
        """Return the cost and text of the lowest-cost path, or `(inf, None)` if no path costs less than `below`.

        The best path to each model context is stored as a linked list. Costs never decrease, so a path is pruned as
        soon as it reaches the bound.
        """
        paths = {" ": (0.0, None)}
        for candidates in [*lattice, ((" ", 0.0),)]:
            next_paths = {}
            for context, (cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    if cost + channel_cost >= below:
                        continue
                    model_cost, next_context = self.read(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if total_cost < (
                        next_paths[next_context][0]
                        if next_context in next_paths
                        else below
                    ):
                        next_paths[next_context] = total_cost, (path, candidate)
            if not next_paths:
                return math.inf, None
            paths = next_paths
        (cost, (path, _)), backtrace = paths[" "], []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return cost, "".join(reversed(backtrace))

    def read(self, context: str, text: str) -> tuple[float, str]:
        """Return the surprisal of `text` given `context`, and the updated context. Any non-letter ends the word."""
        cost = 0.0
        for character in text:
            if character.isalpha():
                cost += self._surprise(context, character)
                context = (context + character)[1 - ORDER :]
            elif context != " ":
                cost += self._surprise(context, " ")
                context = " "
        return cost, context


def build_lattice(chunk: str) -> Lattice:
    """Return the candidates and channel costs for each segment of a chunk. A chunk without letters is left unchanged."""
    if not any(map(str.isalpha, chunk)):
        return [((chunk, 0.0),)]
    word_end = _LAST_WORD_CHARACTER.match(chunk).end()
    return [
        (
            ((segment[0], 0.0),)
            if segment["plain"]
            else _generate_candidates(
                segment[0],
                leading=not segment.start(),
                trailing=segment.end() > word_end,
            )
        )
        for segment in _SEGMENT_PATTERN.finditer(chunk)
    ]


@lru_cache(1024)
def _generate_candidates(run: str, leading: bool, trailing: bool) -> Candidates:
    """Return the candidate decodings for a run of one character, with the literal text first."""
    character, is_letter = run[0], run[0].isalpha()
    candidates = [(run, 0.0 if is_letter or character.isspace() else SYMBOL_COST)]
    if character in SEPARATORS and not (leading or trailing):
        candidates.append(("", SEPARATOR_COST))
    if trailing and character in TRAILING_PUNCTUATION:
        return tuple(candidates)
    for letter in character if is_letter else LEETSPEAK.get(character, ""):
        for num_copies in range(1, min(len(run), 2) + 1):
            if letter * num_copies != run:
                cost = (0.0 if is_letter else LEET_COST) + (
                    REPEAT_COST if num_copies < len(run) else 0.0
                )
                candidates.append((letter * num_copies, cost))
    return tuple(candidates)


def _get_padded_prefixes(fragments: pa.Array) -> np.ndarray:
    """Return one row per fragment with its first `_CONTEXT_LENGTH` code points, right-padded with spaces."""
    return to_code_points(
        pc.utf8_rpad(
            pc.utf8_slice_codeunits(fragments, 0, _CONTEXT_LENGTH), _CONTEXT_LENGTH
        )
    ).reshape(-1, _CONTEXT_LENGTH)


def _decode_leetspeak(prefixes: np.ndarray, letter_index: int) -> np.ndarray:
    """Replace leetspeak symbols with letters in each row, end its first word with a space and zero out the rest."""
    decoded = prefixes.copy()
    for symbol, letters in LEETSPEAK.items():
        decoded[prefixes == ord(symbol)] = ord(letters[letter_index % len(letters)])
    is_delimiter = ~np.char.isalpha(decoded.view("<U1"))
    decoded[is_delimiter] = ord(" ")
    decoded[is_delimiter.cumsum(axis=1) > is_delimiter] = 0
    return decoded


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Mask all whitespace except between fragments of one or two bytes, which are too short to score pairwise."""
    is_word_byte = np.arange(256) >= 128
    is_word_byte[list((string.ascii_lowercase + string.digits + "$@").encode())] = True
    radius = _MAX_FRAGMENT_BYTES + 1
    is_delimiter = np.pad(~is_word_byte[data], radius, constant_values=True)

    def is_delimiter_at(offset: int) -> np.ndarray:
        return is_delimiter[radius + offset :][: len(data)]

    between_fragments = (is_delimiter_at(-radius) | is_delimiter_at(1 - radius)) & (
        is_delimiter_at(radius - 1) | is_delimiter_at(radius)
    )
    return (data <= ord(" ")) & ~between_fragments
