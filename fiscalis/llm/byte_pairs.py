"""A byte-level BPE vocabulary compiled into a transducer that counts tokens.

Reading a word byte by byte, the transducer always knows how many tokens the word has so
far, so each transition carries a change of that number. Its state is what can still
matter: every place where a token that is not finished yet may have begun, with the
token before that place. Two tokens can stand side by side exactly when merging would
leave them apart, which decides the one token that ends at each byte. States and
transitions are made when they are first met.
"""

from __future__ import annotations

import json
import re

import regex

# Places where a word certainly begins: before a space that follows a visible character.
WORD_START = re.compile(r"(?<=\S)(?= )")
# How byte-level vocabularies of this family split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
MOVES = 1_000_000  # transitions kept at a time
WORDS = 500_000    # counts of words kept at a time
_NEVER = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabularies: itself if printable, else the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts under the vocabulary in a ``tokenizers`` file with byte-level BPE."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            setup = json.load(file)
        letters = byte_letters()
        read = lambda piece: bytes(letters[c] for c in piece)
        special = {t["content"] for t in setup["added_tokens"]}
        tokens = {read(piece): i for piece, i in setup["model"]["vocab"].items() if piece not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in setup["model"]["merges"]]
        self.special = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)")
        self.ranks: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}  # token: its two parts and the rank of their merge
        for rank, (a, b) in enumerate((read(a), read(b)) for a, b in merges):
            parts = tokens[a], tokens[b]
            self.ranks[parts] = rank
            made.setdefault(tokens[a + b], (*parts, rank))
        # The pieces at a token's edges while it is merged, each with the rank at which it goes into a larger one.
        self.left, self.right = {}, {}
        for token in tokens.values():
            for side, edges in ((0, self.left), (1, self.right)):
                edge, part, until = [], token, _NEVER
                while True:
                    edge.append((part, until))
                    if part not in made:
                        break
                    part, until = made[part][side], made[part][2]
                edges[token] = edge
        self.nodes: dict[int, int] = {}  # a tree of all tokens: node * 256 + byte
        self.ends: list[int] = [-1]      # the token that ends at each node
        for text, token in tokens.items():
            node = 0
            for b in text:
                node = self.nodes.setdefault(node << 8 | b, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(-1)
            self.ends[node] = token
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def apart(self, one: int, other: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge over their border comes before its parts are merged elsewhere."""
        known = self.pairs.get((one, other))
        if known is None:
            if len(self.pairs) > MOVES:
                self.pairs.clear()
            known = self.pairs[one, other] = not any(
                (rank := self.ranks.get((a, b), _NEVER)) < until_a and rank <= until_b and rank < _NEVER
                for a, until_a in self.right[one] for b, until_b in self.left[other])
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Compile the transition of a state on a byte: the next state and the change in the number of tokens."""
        begun, change, last = [], None, -1
        for node, before, count in self.states[state]:
            node = self.nodes.get(node << 8 | byte)
            if node is not None:
                begun.append((node, before, count))
                token = self.ends[node]
                if change is None and token >= 0 and (before < 0 or self.apart(before, token)):
                    change, last = count + 1, token
        following = (*[(node, before, count - change) for node, before, count in begun], (0, last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        move = self.moves[state << 8 | byte] = number, change
        return move

    def _run(self, word: bytes) -> int:
        if len(self.moves) > MOVES:
            self._forget()
        state = count = 0
        moves = self.moves
        for byte in word:
            state, change = moves.get(state << 8 | byte) or self._move(state, byte)
            count += change
        return count

    def count(self, word: str) -> int:
        """Tokens of a text without special strings."""
        known = self.words.get(word)
        if known is None:
            if len(self.words) > WORDS:
                self.words.clear()
            known = self.words[word] = sum(self._run(part.encode()) for part in SPLIT.findall(word))
        return known
