"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Words whose ids a worker remembers, unless a job asks for fewer: it takes about 220 bytes for each.
REMEMBERED = 1_000_000
#: Bytes of text whose words are looked up together, for each word that is remembered, unless one text is longer.
TOGETHER = 4
#: Two characters that Python takes for white space, in the syntax of Arrow.
_SPACES = r"[\t-\r\x1c-\x1f\x{85}\pZ]{2}"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
# Letters of Latin scripts; U+0130 is left out, as its lower case is two characters.
_LETTERS = string.ascii_letters + "".join(filter(str.isalpha, map(chr, [*range(0xC0, 0x130), *range(0x131, 0x250)])))
_LATIN = re.compile(f"[{_LETTERS}]+")
#: Signs that end a word; an apostrophe may begin a token with the letters after it.
_MARKS = string.punctuation.replace("'", "")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Encodes texts word by word and remembers words, which repeat far more often than texts.

    The tokenizer has to begin a new token at every single space or line break between two other
    characters, and at punctuation after a letter, as byte-level and word-end BPE tokenizers do;
    then the ids of a text are those of its words in turn, each with the space or line break before
    it. A word that begins a line is kept with its line break, any other without its space. Strings
    of special tokens are treated as the tokenizer treats them in a whole text.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the cores belong to other tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.marks: dict[str, bytes] = {}
        self.forms = {ord(letter): self._form(letter) for letter in _LETTERS}
        self.before = self._form(" a").removesuffix(self._form("a"))
        self.line_break = self._encode("\na").removesuffix(self._encode("a"))

    def _encode(self, part: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids).tobytes()

    def _form(self, text: str) -> str:
        """What the tokenizer's model gets to see of a single word."""
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def _encode_latin(self, word: str, before: str) -> bytes:
        """A word of Latin letters is one word to the tokenizer, and each letter has its own form.

        Knowing the forms saves the steps before the model, which take most of the time.
        """
        return array("I", [token.id for token in self.tokenizer.model.tokenize(before + word.translate(self.forms))]).tobytes()

    def _encode_marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self._encode(marks)
        return self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem != word and stem.removeprefix("\n").lower().isalpha():
            ids = self[stem] + self._encode_marks(word[len(stem):])
        elif _LATIN.fullmatch(word):
            ids = self._encode_latin(word, self.before)
        elif word[:1] != "\n":
            ids = self._encode(" " + word)
        elif _LATIN.fullmatch(word, 1):
            ids = self.line_break + self._encode_latin(word[1:], "")
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text; only texts with white space in a row need a look at each character's neighbours."""
        spaced = pc.match_substring_regex(texts, _SPACES)
        plain = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(spaced)), "\n", " \n"), " ")
        if len(plain) == len(texts):
            return plain
        others = pa.array(map(_BETWEEN_WORDS.split, texts.filter(spaced).to_pylist()), plain.type)
        order = np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([plain, others]).take(pa.array(np.argsort(order)))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null and empty texts.

        Each different word of the texts is looked up once.
        """
        split = self._split(texts.fill_null(""))
        firsts, others = pc.list_element(split, 0).to_numpy(zero_copy_only=False), pc.list_slice(split, 1)
        words = others.values.dictionary_encode()
        known = pa.array(list(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))), pa.large_binary())
        if len(self) > self.remembered:
            self.clear()
            self.marks.clear()
        _, ends, ids = known.take(words.indices).buffers()
        at, ids = np.frombuffer(ends, np.int64)[others.offsets.to_numpy()].tolist(), memoryview(ids or b"")
        for first, start, end in zip(firsts, at, at[1:]):
            yield b"".join((self._encode(first), ids[start:end]))

    def __call__(self, text: str | None) -> bytes:
        """The ids of a single text."""
        return next(self.encode(pa.array([text], pa.string())))


_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def encoder(definition: str, remembered: int = REMEMBERED) -> WordEncoder:
    """This worker's encoder for a tokenizer; it stays with the worker from task to task."""
    if (definition, remembered) not in _ENCODERS:
        _ENCODERS[definition, remembered] = WordEncoder(definition, remembered)
    return _ENCODERS[definition, remembered]


def map_tokens(docs: DataFrame, path: str, rows: Callable[[Iterator[tuple[object, bytes]]], Iterator[dict]], schema: str,
               remembered: int = REMEMBERED) -> DataFrame:
    """Apply ``rows`` to each partition's pairs of ``doc_id`` and ids; what it yields become rows."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition, remembered)

        def pairs() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                size = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
                cuts = np.flatnonzero(np.diff(size // (TOGETHER * remembered))) + 1
                for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                    keys, texts = batch.slice(start, end - start).select(["doc_id", "text"]).columns
                    yield from zip(keys.to_pylist(), words.encode(texts))

        yield from in_batches(rows(pairs()), arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def in_batches(rows: Iterator[dict], arrow: pa.Schema, most: int = 1000, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row.values() if isinstance(v, bytes))
        if len(held) >= most or size >= most_bytes:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=arrow)
