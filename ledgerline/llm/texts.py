"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fresh(documents: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet."""
    taken = {x.lower() for x in documents.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def lower_ascii(text: str | None) -> bytes:
    """UTF-8 text with A-Z lower-cased and every other character as it is; NULL is empty."""
    return (text or "").encode("utf-8", "replace").lower()


def word_blocks(text: bytes, overlap: int = 0, size: int = 100_000) -> Iterator[list[bytes]]:
    """Words between ASCII white space, at most ``size`` new ones at a time.

    Each block starts with the last ``overlap`` words of the one before, so
    that runs of overlap + 1 words are each seen once however long a text is.
    """
    rest, held = text, []
    while rest:
        parts = rest.split(None, size)
        rest = parts.pop() if len(parts) > size else b""
        held += parts
        if held:
            yield held
        held = held[-overlap:] if overlap else []


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PackedTokenizer(dict):
    """Token ids of a text as little-endian unsigned 32-bit numbers.

    For a vocabulary of lower-cased words whose tokens never span white space:
    each piece between blanks is encoded once and then looked up. Plain Latin
    words with punctuation behind them go straight to the merge table; every
    other piece takes the tokenizer's full path.
    """

    HELD = 500_000
    PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}  # byte-level alphabet

    def __missing__(self, piece: str) -> bytes:
        plain = self.PLAIN.fullmatch(piece)
        if plain and plain[1].isalpha() and max(plain[1]) < "İ":  # superscripts and fractions match, but are numbers
            word, marks = plain[1].lower(), plain[2]
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.merge(word)]).tobytes()
            if marks:
                ids += self[marks]
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.HELD:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
