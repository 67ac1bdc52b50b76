"""Encoding whole texts with the tokenizers library, one distinct word at a time."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Sequence
from string import punctuation
from struct import pack

# Byte-level BPE never joins characters across these cuts: a word takes one
# space before it along, other white space stands alone.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# White space other than one space between two words.
GAP = re.compile(f"([{SPACE}](?:[{SPACE}]+|(?<! )))")
# Signs that byte-level BPE always cuts off from the letter before them.
MARKS = punctuation.replace("'", "")
CACHED_PIECES = 50_000
CACHED_WORDS = 400_000
# The characters that stand for bytes in byte-level BPE: visible ones for
# themselves, all others for those from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}
CHARACTERS = "".join(chr(BYTE_CHARACTERS.get(b, b)) for b in range(256))


class SpacedWords(dict):
    """Words to their token ids when a space stands before them.

    A full table gives way to a new one, which takes from it (`earlier`) the
    words that it meets again; so frequent words stay and rare ones go.
    """

    def __init__(self, encoder: Encoder, earlier: dict[str, bytes]):
        super().__init__()
        self.encoder, self.earlier = encoder, earlier

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        if found is None:
            bare = word.rstrip(MARKS)
            if bare != word and bare[-1:].isalpha():
                found = self[bare] + self.encoder[word[len(bare):]]
            else:
                found = self.encoder.ids(f" {word}")
        self[word] = found
        return found


class Encoder(dict):
    """Token ids of texts, equal to those of `Tokenizer.encode(text,
    add_special_tokens=False)` for a byte-level BPE file.

    Texts are cut into words and a word met lately is not encoded again: `words`
    has those behind a space, this table all other pieces.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.model._resize_cache(0)  # words met again are found here
        marks = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(marks)})") if marks else None
        self.words = SpacedWords(self, {})

    def __missing__(self, piece: str) -> bytes:
        # Marks behind a word are encoded apart from it, so it is met once.
        word = piece.rstrip(MARKS)
        if word != piece and word[-1:].isalpha() and not (self.special and self.special.fullmatch(piece)):
            found = self[word] + self[piece[len(word):]]
        else:
            found = self.ids(piece)
        self[piece] = found
        return found

    def ids(self, piece: str) -> bytes:
        """The ids of a piece, worked out anew."""
        if piece.lstrip(" ").isalpha():
            # All letters: nothing is left to cut, so the model takes it as it is.
            characters = charmap_decode(piece.encode(), "strict", CHARACTERS)[0]
            ids = [t.id for t in self.model.tokenize(characters)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _pieces(self, text: str) -> list[bytes]:
        """The ids of each piece of a text without special tokens, cut as by `PIECE`."""
        found, parts, spaced = [], GAP.split(text), False
        for at in range(0, len(parts), 2):
            first, *others = parts[at].split(" ")
            if first:
                found.append(self.words[first] if spaced else self[first])
            found += map(self.words.__getitem__, others)
            if at + 1 < len(parts):
                gap = parts[at + 1]
                if at + 3 == len(parts) and not parts[-1]:
                    found.append(self[gap])
                    break
                # The last character of a gap stands alone, or before the next word if it is a space.
                spaced = gap[-1] == " "
                found += [self[piece] for piece in (gap[:-1], "" if spaced else gap[-1]) if piece]
        return found

    def _whole(self, text: str) -> bytes:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return b"".join([ids for at, part in enumerate(parts) if part for ids in ([self[part]] if at % 2 else self._pieces(part))])
        return b"".join(self._pieces(text))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null
        is an empty text."""
        if len(self) > CACHED_PIECES:
            self.clear()
        if len(self.words) > CACHED_WORDS:
            self.words.earlier = {}
            self.words = SpacedWords(self, self.words)
        return [self._whole(t) if t else b"" for t in texts]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for the tokenizer file at `path`."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
