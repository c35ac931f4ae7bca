"""Public tokenizer vocabularies, applied word by word.

Invented and rare words aside, a corpus repeats its words, so each worker
encodes a word once and joins the remembered ids of a text's words.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from holdfast.llm.words import WordTable, spaced_words

IDS = np.dtype("<u4")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """A SentencePiece model; every word is encoded on its own."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.table = WordTable(self._encode)

    def _encode(self, word: bytes) -> bytes:
        return np.array(self.model.encode(word.decode("utf-8", "replace")), IDS).tobytes()

    def encode(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Token ids of each list of words."""
        get = self.table.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), IDS) for words in texts]


class TextVocabulary:
    """A ``tokenizers`` file; ids are exactly those of encoding the whole text.

    Where the vocabulary drops white space and case, a text's ids are those of
    its words one after another; ``by_word`` says whether a probe text behaves
    so. Other vocabularies, and texts that spell a special token, are encoded
    whole.
    """

    PROBE = "It's THE  end, Été isn't\n\tWe 12.5 (x) A."
    #: Full stops and commas as one sign, other ASCII signs as another.
    SIGNS = bytes(
        46 if chr(c) in ".," else c if c >= 128 or chr(c).isalnum() or chr(c).isspace() else 33 for c in range(256)
    )
    AFTER_OTHER = re.compile(rb"([\xc0-\xff][\x80-\xbf]+)[.,]")
    #: Latin letters, each of which most vocabularies spell in one way.
    LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.size = self.model.get_vocab_size()
        added = self.model.get_added_tokens_decoder().values()
        self.special = [token.content.encode().lower() for token in added]
        self.table = WordTable(self._encode)
        parts = [self._whole(word) for word in self._parted(self.PROBE.lower().encode()).split()]
        self.by_word = b"".join(parts) == self._whole(self.PROBE.encode())
        # Words of letters whose spelling does not depend on their neighbours need no
        # normalising and splitting.
        self.merges = self.model.model
        self.spelling = str.maketrans({c: self._spelled(c) for c in self.LETTERS})
        agrees = lambda word: self._merged(word) == self._whole(word.encode())
        simple = self.by_word and agrees("the") and agrees("thehtions")
        plain = [c for c in self.LETTERS if simple and agrees(f"a{c}b{c}")]
        self.plain = re.compile(f"[{''.join(plain)}]+" if plain else "(?!)")

    def _spelled(self, letter: str) -> str:
        """The signs that the merges know ``letter`` by."""
        if self.model.normalizer:
            letter = self.model.normalizer.normalize_str(letter)
        parts = self.model.pre_tokenizer.pre_tokenize_str(letter) if self.model.pre_tokenizer else [(letter, None)]
        return "".join(part for part, _ in parts)

    def _whole(self, text: bytes) -> bytes:
        encoded = self.model.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
        return np.array(encoded.ids, IDS).tobytes()

    def _merged(self, word: str) -> bytes:
        ids = [token.id for token in self.merges.tokenize(word.translate(self.spelling))]
        return pack(f"<{len(ids)}I", *ids)

    def _encode(self, word: bytes) -> bytes:
        """Ids of a new word."""
        text = word.decode("utf-8", "replace")
        return self._merged(text) if self.plain.fullmatch(text) else self._whole(word)

    def _parted(self, text: bytes) -> bytes:
        """``text`` with a space before full stops and commas, if each follows a
        letter or digit: they are pieces of their own there, and words then
        repeat more often."""
        signs = text.translate(self.SIGNS)
        if signs.startswith(b".") or b".." in signs or b"!." in signs:
            return text
        if not all(char.decode("utf-8", "replace").isalnum() for char in set(self.AFTER_OTHER.findall(text))):
            return text
        return text.replace(b".", b" .").replace(b",", b" ,")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        lowered = [text.lower() for text in texts]
        whole = [not self.by_word or any(s in text for s in self.special) for text in lowered]
        words = [[] if direct else spaced_words(self._parted(text)) for text, direct in zip(lowered, whole)]
        get = self.table.__getitem__
        return [
            self._whole(text) if direct else b"".join(map(get, own))
            for text, own, direct in zip(texts, words, whole)
        ]


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> PieceVocabulary:
    """The worker's copy of a SentencePiece model."""
    return PieceVocabulary(path)


@lru_cache(maxsize=2)
def text_vocabulary(path: str) -> TextVocabulary:
    """The worker's copy of a ``tokenizers`` file."""
    return TextVocabulary(path)
