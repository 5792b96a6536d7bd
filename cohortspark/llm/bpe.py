"""Byte-pair encoding by dynamic programming over prefixes, for public tokenizer files.

The encoding of a prefix ends in exactly one token that the token before it tolerates: the merges would leave
the two as they are when they stand alone.  So one pass over a word finds the last token and the number of
tokens of every prefix, and the encoding itself by walking back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from math import inf

import regex

CACHED_WORDS = 600_000
#: Words of the byte-level tokenizers: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PrefixEncoder:
    """Tokens of every prefix of a word, given the vocabulary and the rank of a merge of two neighbours."""

    def __init__(self, ids: dict[str, int], rank: Callable[[str, str], float | None]):
        self.ids, self.rank = ids, rank
        self.longest = max(map(len, ids), default=1)
        self.stable: dict[int, bool] = {}
        self.word, self.count, self.last, self.last_id = "", [0], [""], [-1]
        self.edges: dict[tuple[str, bool], list[tuple[str, float]]] = {}

    def merged(self, text: str, enough: int = 1) -> list[str]:
        """The parts of a short text after merging its best-ranked pair again and again, down to ``enough`` parts."""
        parts = list(text)
        while len(parts) > enough:
            ranks = [(r, i) for i in range(len(parts) - 1) if (r := self.rank(parts[i], parts[i + 1])) is not None]
            if not ranks:
                break
            i = min(ranks)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: str, left: bool) -> list[tuple[str, float]]:
        """The parts at one edge of a token while it is merged, smallest first, each with the rank that ends it."""
        known = self.edges.get((token, left))
        if known is None:
            if len(token) == 1:
                known = [(token, inf)]
            else:
                a, b = self.merged(token, 2)
                known = [*self.edge(a if left else b, left)[:-1], (a if left else b, self.rank(a, b)), (token, inf)]
            self.edges[token, left] = known
        return known

    def stay(self, left: str, right: str) -> bool:
        """Whether both tokens remain when only they are encoded; ``left`` may be empty.

        They do unless, at some time, merging the parts that then touch comes before what either token merges next.
        """
        if not left:
            return self.merged(right) == [right]
        if left not in self.ids:
            return True
        if left[-1] == right[0]:  # runs of one sign: ranks may tie or fall, so merge them in full
            return self.merged(left + right) == [left, right]
        a, b = iter(self.edge(left, False)), iter(self.edge(right, True))
        (x, x_ends), (y, y_ends) = next(a), next(b)
        while True:
            rank = self.rank(x, y)
            if rank is not None and rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == inf:
                return True
            if x_ends <= y_ends:
                x, x_ends = next(a)
            else:
                y, y_ends = next(b)

    def prefixes(self, word: str) -> tuple[list[int], list[str]]:
        """For every prefix length: the number of tokens and the last token.

        What the word before had in common is not computed again, so sorted words are the fastest.  Both
        lists are valid until the next call.
        """
        find, stable, longest = self.ids.get, self.stable, self.longest
        count, last, last_id, before = self.count, self.last, self.last_id, self.word
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del count[shared + 1:], last[shared + 1:], last_id[shared + 1:]
        self.word = word
        for end in range(shared + 1, len(word) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = find(word[start:end])
                if token is not None:
                    pair = last_id[start] << 32 | token  # one number per pair keeps the memory small
                    fits = stable.get(pair)
                    if fits is None:
                        if len(stable) >= CACHED_WORDS:
                            stable.clear()
                        fits = stable[pair] = self.stay(last[start], word[start:end])
                    if fits:
                        break
            else:
                start, token = end - 1, -2  # a sign that no token has stands alone
            count.append(count[start] + 1)
            last.append(word[start:end])
            last_id.append(token)
        return count, last

    def tokens(self, word: str) -> list[str]:
        _, last = self.prefixes(word)
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]


class Remembered(dict):
    """Results by word, computed when first asked for; emptied when full, so memory stays bounded."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def prepare(self, texts: list[str]) -> None:
        """Compute the new space-separated pieces of some texts in sorted order."""
        new = set().union(*(text.split(" ") for text in texts)) - self.keys()
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
        for word in sorted(new):
            self[word]


class ByteLevelCounter:
    """Token counts of a byte-level vocabulary in the ``tokenizers`` JSON format.

    ``content`` is the file's text.  Counts are those of the library without added begin or end tokens: the
    vocabulary's special strings inside a text count as one token each.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        merges = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.encoder = PrefixEncoder(spec["model"]["vocab"], lambda a, b: merges.get((a, b)))
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.signs = {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(
            b for b in range(256) if b not in set(printed))}
        special = sorted((t["content"] for t in spec.get("added_tokens", ())), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words = Remembered(self._word)
        self.spaced = Remembered(lambda piece: self._word(" " + piece) if piece.isalpha() else self._count(" " + piece))

    def _word(self, word: str) -> int:
        return self.encoder.prefixes(self._signs(word))[0][-1]

    def _signs(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.signs)

    def _count(self, text: str) -> int:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        return sum(self.spaced[w[1:]] if w[0] == " " and w[1:].isalpha() else self.words[w] for w in WORDS.findall(text))

    def parts(self, text: str) -> list[tuple[str, bool]]:
        """The text between special strings, and those strings, marked."""
        if not self.special:
            return [(text, False)]
        return [(p, i % 2 == 1) for i, p in enumerate(self.special.split(text)) if p]

    def measure(self, text: str, limit: int) -> tuple[int, int]:
        """The tokens of the whole text, and the length in characters of its longest start that takes at most
        ``limit`` tokens.

        No word spans a single space, so the text is cut there and equal pieces are computed once.  The shorter
        text is never encoded: its length is read off the stored counts of pieces and prefixes.
        """
        total, chars, fits = 0, 0, None
        for part, special in self.parts(text):
            if special:
                pieces, counts = [part], [1]
            elif "  " in part:
                pieces = WORDS.findall(part)
                counts = list(map(self._count, pieces))
            else:
                first, *rest = part.split(" ")
                pieces, counts = None, [self._count(first), *map(self.spaced.__getitem__, rest)]
            here = sum(counts)
            if fits is None and total + here > limit:
                fits = chars + self._fitting(pieces or [first, *(" " + r for r in rest)], counts, limit - total, special)
            total, chars = total + here, chars + len(part)
        return total, chars if fits is None else fits

    def _fitting(self, pieces: list[str], counts: list[int], left: int, special: bool) -> int:
        size = 0
        for piece, count in zip(pieces, counts):
            if count > left:
                break
            size, left = size + len(piece), left - count
        for word in [] if special else WORDS.findall(piece):
            tokens = self.encoder.prefixes(self._signs(word))[0]
            if tokens[-1] > left:
                ends = [len(word[:i].encode()) for i in range(len(word))]
                return size + max(i for i, end in enumerate(ends) if tokens[end] <= left)
            size, left = size + len(word), left - tokens[-1]
        return size


class PieceCodec:
    """Encoding and decoding with a SentencePiece BPE model, given the file's bytes.

    Spaces are written as U+2581 and one is put before a text; a character without a piece becomes its bytes.
    """

    SPACE = "▁"

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(content)
        normal, byte, unknown = 1, 6, 2
        if model.trainer_spec.model_type != 2 or model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("a BPE model that keeps texts as they are is needed")
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == normal}
        ranks = {p.piece: -p.score for p in model.pieces if p.type == normal}
        self.encoder = PrefixEncoder(ids, lambda a, b: ranks.get(a + b))
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == byte}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == unknown)
        self.written = [p.piece.replace(self.SPACE, " ").encode() if p.type == normal else b"" for p in model.pieces]
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        self.spaced = Remembered(lambda piece: self._ids(self.SPACE + piece))

    def _ids(self, word: str) -> bytes:
        out: list[int] = []
        for token in self.encoder.tokens(word):
            known = self.encoder.ids.get(token)
            out += [known] if known is not None else [self.bytes.get(b, self.unknown) for b in token.encode()]
        return b"".join(i.to_bytes(4, "little") for i in out)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers.

        No piece has a space after another sign, so the text is cut before each space that follows one.
        """
        if not text:
            return b""
        text = text.replace(self.SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            cuts = re.findall(r" +[^ ]*|[^ ]+", " " + text)
            return b"".join(self.spaced[c[1:].replace(" ", self.SPACE)] for c in cuts)
        return b"".join(map(self.spaced.__getitem__, text.split(" ")))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")
