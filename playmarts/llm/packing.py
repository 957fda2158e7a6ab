"""Packing documents into training sequences without padding and without mixing documents.

A document's token ids, with an end mark, are cut into pieces whose lengths are
powers of two: as many of the longest length as fit, then the binary digits of the
rest. Every piece is a sequence of its own, so nothing is padded and no sequence
crosses documents. Pieces of equal length share a bucket, from which a trainer
takes batches of one shape.

Rows with NULL or blank text give the end mark alone. Repeated rows and repeated
ids are packed row by row. An empty table gives an empty result; columns beside
the id and the text are not read.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmarts.llm.common import read_table, ship, slices

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Beyond so many words, a Python worker forgets those it hasn't met for as many new ones.
KNOWN_WORDS = 300_000
PIECES_BYTES = 4 << 20


def hidden_bytes() -> dict[int, int]:
    """The characters that stand for bytes in a byte-level vocabulary, where they aren't the bytes' own: from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in visible)}


class WordTokenizer:
    """Token ids by a tokenizer that never joins words across white space.

    Such a tokenizer gives a text the ids of its words in turn, so the different words of
    many texts are found first, and each is tokenized once and then looked up. Only ASCII
    white space parts words here; what else the tokenizer takes for space stays inside a
    word and is left to it.

    If it folds case and parts letters from marks, words that differ only in capitals or in
    marks behind share an entry, and new letters need no more than its vocabulary. Whether
    it does is tried on a few words at the start.
    """

    HIDDEN = hidden_bytes()
    #: Latin, Greek and Cyrillic letters whose small ones don't depend on their place, as with capital sigma, or need accents apart.
    LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f\u0391-\u03a1\u03a4-\u03ce\u0400-\u045f]+"
    MARKS = "!#$%&*,.:;?"
    TRIED = ["Word,", "\u00c9COLE.", "stra\u00dfe!", "\u041c\u0438\u0440?", "a;", "Za\u017c\u00f3\u0142\u0107:", "Word***", "\u00e9t\u00e9.$%&#"]

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known, self.earlier, self.folds = {}, {}, True
        self.folds = self.ids(self.TRIED) == [self.encoded(t) for t in self.TRIED]
        self.known = {"": b""}

    def encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def vocabulary_ids(self, word: str) -> bytes:
        """The ids of small letters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.HIDDEN)
        packed = self.packed
        return b"".join([packed[t.id] for t in self.model.tokenize(word)])

    def looked_up(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of different words, of which new ones are tokenized."""
        known, earlier, found = self.known, self.earlier, []
        letters = re.compile(self.LETTERS)
        for word in words.to_numpy(zero_copy_only=False).tolist():
            ids = known.get(word)
            if ids is None:
                ids = earlier.get(word)
                if ids is None:
                    ids = self.vocabulary_ids(word) if self.folds and letters.fullmatch(word) else self.encoded(word)
                known[word] = ids
            found.append(ids)
        return pa.array(found, pa.large_binary())

    def word_ids(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of different words, by their small letters and the marks behind them where they have no more."""
        if not self.folds:
            return self.looked_up(words)
        plain = pc.match_substring_regex(words, f"^{self.LETTERS}[{self.MARKS}]*$")
        small = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, self.MARKS)), words)
        marks = pc.if_else(plain, pc.replace_substring_regex(words, f"^{self.LETTERS}", ""), "")
        parts = pa.concat_arrays([small, marks]).dictionary_encode()
        ids = self.looked_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", pa.large_binary()))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            # Words not met since the last time are forgotten, the others are taken over when they are met.
            self.known, self.earlier = {}, self.known
        words = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.string()))
        different = words.flatten().dictionary_encode()
        ids = self.word_ids(different.dictionary).take(different.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in pairwise(ends)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, which keeps it from task to task."""
    return WordTokenizer(path)


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_lengths(total: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """``total`` as a sum of powers of two, longest first, none above ``longest``.

    >>> piece_lengths(11, 4)
    [4, 4, 2, 1]
    """
    rest = total % longest
    return [longest] * (total // longest) + [1 << k for k in range(longest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per sequence.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids it
    holds, ``ids`` has them as little-endian unsigned 32-bit numbers, and
    ``sequence_id`` names the sequence. ``tokenizer_path`` must be readable on
    every executor; ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    ship()
    end_mark = np.array([END_ID], "<u4").tobytes()
    wanted = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    id_type = wanted.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        for part in slices(batches, PIECES_BYTES):
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            for row, ids in enumerate(tokenizer.ids(part.column(1).to_pylist())):
                ids += end_mark
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(ids) // 4)
                    pieces.append(ids[4 * start : 4 * (start + length)])
                    start += length
            own = part.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(pieces, pa.binary())], names)

    packed = wanted.mapInArrow(pack, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")
    return packed.withColumnRenamed("doc_id", id_col).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new folder with one subfolder per sequence length."""
    sequences.write.partitionBy("length").parquet(path)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document's tokens went: one row per piece, with a CRC-32 of its ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_path or default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
