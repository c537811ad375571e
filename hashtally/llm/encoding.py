"""Fast exact token ids of whole texts, for use inside Spark's Python workers.

Many vocabularies drop white space before they merge pieces, so a text's ids are the ids
of its chunks between spaces one after another.  For those, each distinct chunk is encoded
once per worker and remembered; a very long text is thereby split at boundaries that
cannot change its ids.  Vocabularies that keep white space are given whole texts.
"""

from __future__ import annotations

import os
import re
from array import array

#: Distinct chunks, and distinct words in them, that a worker remembers before it starts
#: afresh (together about 150 MB), and the longest chunk worth remembering.
REMEMBERED, LONGEST_REMEMBERED = 300_000, 64
#: Texts that show whether white space is a safe place to split.
_PROBES = ("one two", " Don't  stop\n", "a, b 12\t.", "x éè 中 z")
#: Words of Latin letters, perhaps with one mark behind, make up most new chunks.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_WORD_PROBES = ("Probe", "Éclairs", "straße", "ñandú", "THE", "end.", "Été,")
#: Vocabularies on bytes write each byte as one character: printable ones as themselves,
#: the others as those from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))

_encoders: dict[str, "TextEncoder"] = {}


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Chunks(dict):
    """Ids by chunk; a chunk that is looked up for the first time is encoded."""

    def __init__(self, encode, model):
        self.encode, self.model = encode, model
        self.words = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        parts = self.model and _WORD.fullmatch(chunk)
        if parts:
            word, mark = parts.groups()
            ids = self.words.get(word) or self.word(word)
            if mark:
                ids += self[mark]
        else:
            ids = _packed(self.encode(chunk))
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids

    def word(self, word: str) -> bytes:
        """The ids of a word of Latin letters, straight from the merge table."""
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        text = word.lower()
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = _packed([token.id for token in self.model.tokenize(text)])
        if len(word) <= LONGEST_REMEMBERED:
            self.words[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with the vocabulary file at ``path``, without added special tokens.

    ``.json`` files are read by ``tokenizers`` and ``.model`` files by ``sentencepiece``.
    """

    def __init__(self, path: str):
        self._chunks = None
        if path.endswith(".model"):
            import sentencepiece

            self._encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        if all(self._encode(p) == [i for c in p.split() for i in self._encode(c)] for p in _PROBES):
            self._chunks = _Chunks(self._encode, tokenizer.model)
            if any(self._chunks[w] != _packed(self._encode(w)) for w in _WORD_PROBES):
                self._chunks = _Chunks(self._encode, None)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self._chunks is None:
            return _packed(self._encode(text))
        return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a vocabulary file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
