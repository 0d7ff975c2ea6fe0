"""Division of texts into the words that byte-level tokenizers treat on their own."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Texts are tokenized in runs of this many characters: the longer the run, the
# more of its words repeat and are tokenized once.
RUN_CHARS = 8_000_000
# White space of one byte in UTF-8, and the last two bytes of the wider ones.
_SPACES = np.isin(np.arange(256), [*b"\t\n\v\f\r "])
_WIDE_SPACES = np.unique([int.from_bytes(c.encode()[-2:]) for c in (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")])
# Pieces whose words are Python strings at a time.
_PIECES_AT_ONCE = 50_000
# How byte-level vocabularies of this kind divide a text into words.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes for themselves, the others from U+0100 on in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def take_runs(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen runs of ``values`` in a row; ``lengths`` says where each run ends."""
    starts, each = np.cumsum(lengths) - lengths, lengths[chosen]
    return values[np.repeat(starts[chosen] - (np.cumsum(each) - each), each) + np.arange(each.sum())]


def sums_by_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each text's values, the texts' values standing in a row."""
    ends = np.cumsum(sizes)
    total = np.append(0, np.cumsum(values))
    return total[ends] - total[ends - sizes]


def text_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text of a large string array without nulls ends in their bytes, and the bytes."""
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return places[1:] - places[0], np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]]


def ends_in_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the UTF-8 text before each place ends in white space.

    Of wider characters only the last two bytes count, so a few others pass for white space."""
    space = _SPACES[data[ends - 1]]
    wide = np.flatnonzero(data[ends - 1] >= 0x80)
    space[wide] = np.isin(data[ends[wide] - 2].astype(np.int64) << 8 | data[ends[wide] - 1], _WIDE_SPACES)
    return space


def divide_pieces(pieces: pa.Array, specials: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of distinct pieces: all runs of words, their lengths, and which run is each piece's."""
    ends, data = text_ends(pieces)
    # Pieces that begin with a white space and end in another character are
    # divided in one go: no word reaches from one into the next.
    joined = _SPACES[data[np.append(0, ends[:-1])]] & ~ends_in_space(data, ends)
    for special in specials:
        joined &= ~pc.match_substring(pieces, special).to_numpy(zero_copy_only=False)
    row = pieces.filter(pa.array(joined))
    words = _WORD.findall("".join(row.to_numpy(zero_copy_only=False)))
    word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    lengths = np.diff(np.searchsorted(word_ends, np.cumsum(pc.utf8_length(row).to_numpy()), "right"), prepend=0).tolist()
    split = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")").split if specials else lambda piece: [piece]
    for piece in pieces.filter(pa.array(~joined)).to_pylist():
        own = [w for i, part in enumerate(split(piece)) for w in ([part] if i % 2 else _WORD.findall(part))]
        words += own
        lengths.append(len(own))
    runs = np.where(joined, np.cumsum(joined), len(row) + np.cumsum(~joined)) - 1
    return pa.array(words, pa.large_string()), np.array(lengths, np.int64), runs


class DividedTexts(NamedTuple):
    """Texts as runs of pieces, and each distinct piece as a run of words."""

    pieces: np.ndarray  # numbers of all texts' pieces in a row
    per_text: np.ndarray
    words: np.ndarray  # numbers of all distinct pieces' words in a row
    per_piece: np.ndarray
    distinct: pa.Array  # the words by number


def divide_texts(texts: pa.Array, specials: list[str]) -> DividedTexts:
    """The words of texts; a null text has none, a special string is a word of its own.

    Texts are first cut at white space, and each distinct piece is divided into
    words only once.
    """
    ends, data = text_ends(texts.cast(pa.large_string()).fill_null(""))
    # No word reaches over a white space that follows another character.
    at = np.flatnonzero(_SPACES[data[1:]]) + 1
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[0] = is_cut[ends] = is_cut[at[~ends_in_space(data, at)]] = True
    cuts = np.flatnonzero(is_cut)
    del at, is_cut
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    words, lengths, runs = [pa.array([], pa.large_string())], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(pieces.dictionary), _PIECES_AT_ONCE):
        found = divide_pieces(pieces.dictionary[start:start + _PIECES_AT_ONCE], specials)
        words.append(found[0])
        lengths.append(found[1])
        runs.append(found[2] + start)
    # Arrow tells words apart that differ only behind a NUL character; pandas does not.
    coded = pa.concat_arrays(words).dictionary_encode()
    return DividedTexts(np.concatenate(runs)[pieces.indices.to_numpy()], np.diff(np.searchsorted(cuts, ends), prepend=0),
                        coded.indices.to_numpy(), np.concatenate(lengths), coded.dictionary)
