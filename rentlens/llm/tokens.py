"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Marks that end a word; they are encoded apart from the letters before them. Those of special tokens are not among them.
_PUNCTUATION = ",.;:!?#$%&*"
#: The first character past the Latin letters, whose classes and lower case are the same in every version of Unicode.
_AFTER_LATIN = "\u0250"
#: Byte-level tokenizers write bytes as the Latin-1 characters of that number, but for these, which have no visible one.
_BYTE_SIGNS = {byte: 0x122 + i for i, byte in enumerate([*range(0x80, 0xA1), 0xAD])}
#: Pieces remembered at most, and bytes of text whose words are looked up together.
_MOST_PIECES, _TEXT_BYTES = 1_000_000, 8 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseTokenizer(dict):
    """Encodes texts word by word and remembers the ids of pieces seen before.

    Byte-pair tokenizers that split texts at white space and at the end of
    letters give a word, with the single space before it, the same ids wherever
    it stands, so the result equals that of encoding the text at once. The
    dictionary has the pieces that the text at hand needs and their ids as bytes
    of unsigned 32-bit integers. Between texts they are kept in Arrow arrays,
    which take about a fifth of the memory.
    """

    def __init__(self, path: str):
        super().__init__()
        self._pieces, self._ids = pa.array([], pa.string()), _as_lists([])
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # What reaches the merges of a word: all of it with a sign for the space, or its lower-case letters alone.
        normalizer = self._tokenizer.normalizer
        shaped = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(" Ab") if normalizer else " Ab")
        self._space, self._lower = {"\u0120Ab": ("\u0120", False), "ab": ("", True)}.get("|".join(part for part, _ in shaped), (None, False))

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(_PUNCTUATION)
        if stem != piece and _ends_in_letter(stem):
            ids = self[stem] + self[piece[len(stem):]]
        else:
            ids = array("I", self._encode_word(piece)).tobytes()
        self[piece] = ids
        return ids

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, piece: str) -> list[int]:
        """Ids of a piece; a word of Latin letters is one unit to the tokenizer and goes straight to its merges."""
        word = piece[1:] if piece[:1] == " " else piece
        letters = word.lower() if self._lower else word
        if self._space is None or not letters.isalpha() or not (word.isascii() or max(word) < _AFTER_LATIN):
            return self._encode(piece)
        if not word.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return [token.id for token in self._model.tokenize(letters if word is piece else self._space + letters)]

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty. Each different word of some megabytes of text is looked up once."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // _TEXT_BYTES, prepend=0, append=0)[:-1])
        for start, end in pairwise(np.unique([0, *cuts, len(texts)]).tolist()):
            try:
                yield from self._encode_some(pc.fill_null(texts.slice(start, end - start), ""))
            finally:
                # Arrow would keep for itself what it took for these words.
                pa.default_memory_pool().release_unused()

    def _encode_some(self, texts: pa.Array) -> Iterator[np.ndarray]:
        uneven = [not _evenly_spaced(text.as_py()) for text in texts]
        edges, code, known = _split(pc.if_else(pa.array(uneven), "", texts))
        # Line ends and what follows them, or begins a text, have no space before them.
        line_end = code == known.index("\n").as_py()
        bare = line_end | np.append(True, line_end[:-1])
        bare[edges[:-1]] = True
        code = 2 * code + bare
        used = np.zeros(2 * len(known), bool)
        used[code] = True
        different = np.flatnonzero(used)
        pieces = pc.binary_join_element_wise(pa.array([" ", ""]).take(pa.array(different & 1)), known.take(pa.array(different >> 1)), "")
        taken = self._look_up(pieces).take(pa.array((np.cumsum(used, dtype=np.int32) - 1)[code]))
        del known, code, bare, line_end, pieces
        found, edges = taken.flatten().to_numpy(), taken.offsets.to_numpy()[edges]
        for i, whole in enumerate(uneven):
            yield np.array(self._encode(texts[i].as_py()), np.uint32) if whole else found[edges[i]:edges[i + 1]]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of different pieces; those not remembered are encoded, with the help of stems that are."""
        stems = pc.utf8_rtrim(pieces, _PUNCTUATION)
        shorter = pc.less(pc.binary_length(stems), pc.binary_length(pieces))
        stems = stems.filter(shorter)
        places = pc.index_in(pa.concat_arrays([pieces, stems]), value_set=self._pieces)
        place, stem_place = places[:len(pieces)], places[len(pieces):]
        new = pc.is_null(place)
        helpful = pc.and_(new.filter(shorter), pc.is_valid(stem_place))
        self.update(zip(stems.filter(helpful).to_pylist(), _as_bytes(self._ids.take(stem_place.filter(helpful)))))
        helpers = len(self)
        encoded = _as_lists([self[piece] for piece in pieces.filter(new).to_pylist()])
        ids = pa.concat_arrays([self._ids, encoded]).take(pa.array(np.where(new, len(self._ids) + np.cumsum(new) - 1, pc.fill_null(place, 0))))
        self._pieces = pa.concat_arrays([self._pieces, pa.array(islice(self, helpers, None), pa.string())])[-_MOST_PIECES:]
        self._ids = pa.concat_arrays([self._ids, _as_lists(list(islice(self.values(), helpers, None)))])[-_MOST_PIECES:]
        self.clear()
        return ids


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Where each text's words begin, a number for every word, and the different words in the order of their numbers."""
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
    coded = words.flatten().dictionary_encode()
    return words.offsets.to_numpy(), coded.indices.to_numpy(), coded.dictionary.cast(pa.string())


def _as_lists(ids: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
    return pa.LargeListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.uint32)))


def _as_bytes(lists: pa.Array) -> list[bytes]:
    values = lists.flatten().to_numpy().tobytes()
    return [values[4 * start:4 * end] for start, end in pairwise(lists.offsets.to_pylist())]


def _evenly_spaced(text: str) -> bool:
    """Whether all white space is single and stands between words; other texts are not cut into words."""
    words = text.split()
    return len(text) - sum(map(len, words)) == len(words) - 1


def _ends_in_letter(word: str) -> bool:
    """Whether a letter ends ``word`` in lower case and composed form too; some turn into a letter and a mark."""
    return normalize("NFC", word[-1:].lower()).isalpha()


@lru_cache(maxsize=4)
def tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer per file and worker process, which keeps its words from task to task."""
    return WordwiseTokenizer(path)
