"""Batch byte-pair encoding using a single depth-first traversal of a trie of words.

Dropping the last token of an encoding gives the encoding of a shorter prefix, so only each prefix's last token needs to
be stored. It is the unique token that is a suffix of the prefix and is compatible with the preceding token, meaning no
merge crosses their boundary (van Antwerpen and Neubeck, 2024). Each trie node derives its last token from its
ancestors, so shared prefixes are encoded only once.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from aircast.errors import InvalidDataError

_NO_MERGE_RANK = -1
_TERMINAL_KEY = ""
_PAIR_CACHE_SIZE = 2**19


@dataclass(slots=True)
class _Tail:
    """An Aho-Corasick-style automaton state: the longest suffix of the input so far that is a prefix of some token.

    `endings` lists the tokens that are suffixes of `text`, each with its length and a cache of its compatibility with
    preceding tokens. `after` caches the state transitions by next symbol.
    """

    text: str
    endings: list[tuple[int, int, dict]]
    after: dict[str, "_Tail"]


class TrieEncoder:
    """A BPE encoder built from a vocabulary, merges in rank order and an optional end-of-word suffix."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        self._word_end = end_of_word_suffix
        self._size = max(vocab.values()) + 1
        self._birth, self._parts = [_NO_MERGE_RANK] * self._size, [(0, 0)] * self._size
        self._ranks = {}
        for rank, (left, right) in enumerate(merges):
            token = vocab[left + right]
            self._birth[token], self._parts[token] = rank, (vocab[left], vocab[right])
            self._ranks[vocab[left] * self._size + vocab[right]] = rank

        # A token can only appear in an encoding if its own text encodes to that single token.
        self._reachable = {
            text: token
            for text, token in vocab.items()
            if self._birth[token] == _NO_MERGE_RANK
        }
        for rank, (left, right) in enumerate(merges):
            token = vocab[left + right]
            if (
                self._birth[token] != rank
                or max(self._birth[part] for part in self._parts[token]) > rank
            ):
                raise InvalidDataError(
                    f"The token {left + right} is not made by one merge of earlier tokens."
                )
            if (
                left in self._reachable
                and right in self._reachable
                and self._stay_apart(*self._parts[token], rank)
            ):
                self._reachable[left + right] = token
        self._prefixes = {
            text[:stop] for text in self._reachable for stop in range(1, len(text) + 1)
        }
        self._root, self._tails = _Tail("", [], {}), {}
        self._may_follow = defaultdict(dict)
        self._judged = 0

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return a mapping from each distinct word to its token IDs."""
        encodings, path = {}, [(None, 0, self._root)]
        stack = [(1, *branch) for branch in self._trie(words).items()]
        while stack:
            depth, symbol, child = stack.pop()
            # `path` holds one (last token, token start depth, automaton state) tuple per ancestor.
            del path[depth:]
            while symbol != _TERMINAL_KEY:
                state = path[-1][2].after.get(symbol) or self._extend(
                    path[-1][2], symbol
                )
                for token, length, compatibility_cache in state.endings:
                    prev_token = path[depth - length][0]
                    is_compatible = compatibility_cache.get(prev_token)
                    if is_compatible or (
                        is_compatible is None and self._judge(prev_token, token)
                    ):
                        path.append((token, depth - length, state))
                        break
                else:
                    raise InvalidDataError(
                        f"The vocabulary has no token for {symbol!r}."
                    )
                depth, node = depth + 1, child
                symbol, child = node.popitem()
                while node:
                    stack.append((depth, *node.popitem()))
            encodings[child] = _backtrack_tokens(path)
        return encodings

    def _trie(self, words: Iterable[str]) -> dict:
        root = {}
        for word in words:
            node = root
            for symbol in word[:-1]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(word[-1] + self._word_end, {})[_TERMINAL_KEY] = word
        return root

    def _extend(self, state: _Tail, symbol: str) -> _Tail:
        """Compute and cache the next state for `symbol`. The state count is bounded by the number of token prefixes."""
        text = state.text + symbol
        while text and text not in self._prefixes:
            text = text[1:]
        if text not in self._tails:
            num_symbols = len(text) - len(symbol) + 1
            candidates = (
                (self._reachable.get(text[start:]), num_symbols - start)
                for start in range(num_symbols)
            )
            endings = [
                (token, length, self._may_follow[token])
                for token, length in candidates
                if token is not None
            ]
            self._tails[text] = _Tail(text, endings, {})
        state.after[symbol] = self._tails[text]
        return self._tails[text]

    def _judge(self, prev_token: int | None, token: int) -> bool:
        is_compatible = prev_token is None or self._stay_apart(
            prev_token, token, len(self._ranks)
        )
        if self._judged < _PAIR_CACHE_SIZE:
            self._may_follow[token][prev_token], self._judged = (
                is_compatible,
                self._judged + 1,
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge ranked before `rank_limit` crosses the boundary of two adjacent tokens as they are built.

        The merges at the boundary are undone in reverse rank order. Merges of equal rank are applied left to right.
        """
        while self._ranks.get(left * self._size + right, rank_limit) >= rank_limit:
            if self._birth[left] > self._birth[right]:
                rank_limit = self._birth[left]
                left = self._parts[left][1]
            elif self._birth[right] != _NO_MERGE_RANK:
                rank_limit = self._birth[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


def _backtrack_tokens(path: list[tuple]) -> list[int]:
    tokens, depth = [], len(path) - 1
    while depth:
        token, depth, _ = path[depth]
        tokens.append(token)
    return tokens[::-1]
