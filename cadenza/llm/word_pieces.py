"""Splitting text into the pieces that byte-level BPE encodes one by one.

The split rule is the published one of byte-level BPE vocabularies:
contractions, letters, digits and other signs, each with one leading space,
and runs of white space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Characters with the Unicode property White_Space, as a character class.
_SPACE = r"\t-\r \x85\xa0  -     　"
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")


def _property_class(name: str) -> str:
    """The characters with a Unicode property, as ranges for a character class."""
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    runs = (m[0] for m in regex.finditer(rf"\p{{{name}}}+", every))
    return "".join(f"\\U{ord(r[0]):08x}-\\U{ord(r[-1]):08x}" for r in runs)


@cache
def splitter() -> Callable[[str], list[str]]:
    """A function that cuts a text into its pieces; joined, they are the text again."""
    full = re.compile(_SPLIT.format(S=_SPACE, L=_property_class("L"), N=_property_class("N"))).findall
    # The same rule for ASCII alone: its short classes are several times as fast.
    plain = re.compile(_SPLIT.format(S=r"\t-\r ", L="A-Za-z", N="0-9")).findall
    return lambda text: plain(text) if text.isascii() else full(text)


class TextEncoder:
    """Encodes texts piece by piece, working out each piece once.

    ``encode_pieces`` turns a list of pieces into the packed ids of each
    (little-endian, 32 bits an id); a text's ids are those of its pieces in a row. A space before a
    visible character always starts a new piece, so texts are first cut at spaces. Arrow
    numbers the different parts of a batch of texts; only those not met before are cut into
    pieces. Both tables hold at most ``limit`` entries, so memory stays bounded on any
    corpus; frequent words come early and find room.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]],
                 limit: int = 400_000, longest: int = 64):
        self._encode_pieces = encode_pieces
        self._limit, self._longest = limit, longest
        self._pieces: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        split, join = splitter(), b"".join
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        starts = cut.offsets.to_numpy()
        coded = cut.flatten().dictionary_encode()
        places, parts = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # White space behind a space belongs to the same piece: such a text is cut as a whole.
        odd = np.fromiter((not p or p[0].isspace() for p in parts), bool, len(parts))
        joined = odd[places]
        joined[starts[:-1]] = False  # no space before a text's first part
        whole = np.logical_or.reduceat(joined, starts[:-1]).tolist()
        heads = [split(text if at_once else parts[i])
                 for text, at_once, i in zip(texts, whole, places[starts[:-1]].tolist())]
        values = list(map(self._parts.get, parts))
        new = [i for i, (value, skip) in enumerate(zip(values, odd.tolist())) if value is None and not skip]
        plain, wide = ([i for i in new if parts[i].isascii() == ascii_] for ascii_ in (True, False))
        new = plain + wide  # a text of ASCII alone is split faster
        pieces = [p for some in (plain, wide) for p in split("".join([" " + parts[i] for i in some]))]
        learned, old = self._learn(chain(pieces, chain.from_iterable(heads))), self._pieces
        ids = list(map(learned.get, pieces, map(old.get, pieces)))
        # Parts hold no space, so each begins where a piece begins with one.
        firsts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
        for i, a, b in zip(new, firsts, [*firsts[1:], len(pieces)]):
            values[i] = ids[a] if b - a == 1 else join(ids[a:b])
        self._keep(self._parts, ((parts[i], values[i]) for i in new))
        own, bounds = places.tolist(), starts.tolist()
        return [join(chain(map(learned.get, head, map(old.get, head)),
                           () if at_once else map(values.__getitem__, own[a + 1:b])))
                for head, at_once, a, b in zip(heads, whole, bounds, bounds[1:])]

    def _learn(self, wanted: Iterable[str]) -> dict[str, bytes]:
        """Encode the pieces among ``wanted`` that the table lacks."""
        new = list(set(wanted).difference(self._pieces))
        values = dict(zip(new, self._encode_pieces(new)))
        self._keep(self._pieces, values.items())
        return values

    def _keep(self, table: dict[str, bytes], new: Iterable[tuple[str, bytes]]) -> None:
        """Add short entries while there is room."""
        room = max(0, self._limit - len(table))
        table.update([p for p in islice(new, room) if len(p[0]) <= self._longest])


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow in order from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def byte_level_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encodes pieces with the model of a byte-level ``tokenizers`` definition.

    The pieces are split already, so the library neither splits them again nor tracks offsets.
    """
    letters, tokenize = str.maketrans(byte_letters()), tokenizer.model.tokenize

    def encode(pieces: list[str]) -> list[bytes]:
        # No UTF-8 text holds the byte 255, so it keeps the pieces apart.
        spelled = b"\xff".join(map(str.encode, pieces)).decode("latin-1").translate(letters).split("\xff")
        ids, ends = array("I"), [0]
        for piece in spelled if pieces else ():
            ids.extend([token.id for token in tokenize(piece)])
            ends.append(4 * len(ids))
        packed = np.array(ids, "<u4").tobytes()
        return [packed[a:b] for a, b in pairwise(ends)]

    return encode


def unpack(ids: bytes) -> list[int]:
    """Packed ids as numbers."""
    return np.frombuffer(ids, "<u4").tolist()
