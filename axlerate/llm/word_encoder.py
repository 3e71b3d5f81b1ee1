"""Token ids of whole texts, through a bounded cache of the ids of their words."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

from axlerate.llm.worker_cache import keep

#: The characters with Unicode's White_Space property.
WHITE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


#: Latin letters, perhaps after a space, and what follows their first sign: no token joins the two.
#: The dotted capital I is left out, since its lower case has a combining mark.
_LETTERS = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-/:-@[-`{-~].*)?", re.DOTALL).fullmatch


class WordEncoder(dict):
    """Encodes texts exactly as a byte-level BPE tokenizer does, looking repeated words up instead of merging them again.

    A word is a run of other characters with the white space before it. No token of a
    tokenizer that splits texts at white space crosses from one such word into the next,
    so the words' ids, joined, are the text's ids. With ``spaces=False``, for tokenizers
    that drop white space, words come without it. Texts that hold one of the tokenizer's added
    tokens, such as ``<|endoftext|>``, go to the tokenizer itself, which reads it as one id. The encoder maps known words to their ids. Once they fill half of ``keep_bytes``
    they become the older half, from which words are taken back when they are used again.
    """

    def __init__(self, path: str, spaces: bool = True, keep_bytes: int = 120_000_000):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self._tokenizer, self._added = tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._normalizer, self._splitter, self._model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self._runs = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+" if spaces else f"[^{WHITE}]+").findall
        # A letter looks the same to the model whatever letters are around it.
        self._shown = {ord(c): self._show(c) for c in " " + "".join(filter(_LETTERS, map(chr, range(0x250))))}
        # Texts with none of these have a single space or line break before each word but the first.
        self._uneven = ["\0", *(a + b for a in " \n" for b in " \n"), *sorted(set(WHITE) - {" ", "\n"})]
        self._spaces, self._older = spaces, {}
        self._held, self._keep = 0, keep_bytes // 2

    def encode(self, text: str) -> bytes:
        """The text's ids, four little-endian bytes each."""
        if any(token in text for token in self._added):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self._held > self._keep:
            self._older = dict(self)
            self.clear()
            self._held = 0
        return b"".join(map(self.__getitem__, self._words(text)))

    def _words(self, text: str) -> list[str]:
        if self._spaces:
            if not text or any(map(text.__contains__, self._uneven)):
                return self._runs(text)
            return text.replace(" ", "\0 ").replace("\n", "\0\n").removeprefix("\0").split("\0")
        # str.split also splits at four control characters that are not white space in Unicode.
        return self._runs(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            letters = word[1:] if word[0] == " " else word
            if letters.isascii() and letters.isalpha():
                ids = self._merge_letters(word)
            elif not (found := _LETTERS(word)):
                ids = self._merge(word)
            elif found[2]:
                ids = self[found[1]] + self[found[2]]
            else:
                ids = self._merge_letters(word)
        self[word] = ids
        self._held += 220 + len(word) + len(ids)
        return ids

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text) if self._normalizer else text)

    def _show(self, letter: str) -> str:
        return "".join(part for part, _ in self._split(letter))

    def _merge_letters(self, word: str) -> bytes:
        """The ids of letters alone, which the tokenizer doesn't split."""
        letters = word.lstrip(" ")  # str.translate is fastest where ASCII stays ASCII
        shown = letters.translate(self._shown)
        if len(letters) < len(word):
            shown = self._shown[0x20] + shown
        return array("I", [t.id for t in self._model.tokenize(shown)]).tobytes()

    def _merge(self, word: str) -> bytes:
        return array("I", [t.id for part, _ in self._split(word) for t in self._model.tokenize(part)]).tobytes()


def word_encoder(path: str, spaces: bool = True) -> WordEncoder:
    """The Python worker's encoder, kept over tasks until another operator runs there."""
    return keep(("word encoder", path, spaces), lambda: WordEncoder(path, spaces))
