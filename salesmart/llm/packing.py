"""Packing documents into training sequences: concatenate and cut.

All documents, each followed by an end token, form one long row of tokens that is
cut every ``length`` tokens. The place of a document in that row is the sum of the
tokens before it: every task adds up its own documents while it writes their
tokens, and the totals of the tasks before it are added afterwards. Only the last
sequence can be shorter than ``length``.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.storage import saved

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its task in the low 33 bits
_MOST_WORDS = 500_000
_KEPT_LENGTH = 64
_ENDING = re.compile(r"([.,;:!?*&%$#](?<=[^\W\d_].)[.,;:!?*&%$#]*)(?=\s|$)")


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all others for the next free ones from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(free)) for b in range(256))


def _splits_words(definition: dict) -> bool:
    """Whether a tokenizer normalises and splits texts so that words can be encoded one by one."""
    steps = (definition.get("normalizer") or {}).get("normalizers", [])
    splits = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"] == {"Regex": pattern}
        and not splits[1]["add_prefix_space"]
    )


class CachedTokenizer:
    """Encodes texts word by word and remembers frequent words.

    For byte-level tokenizers that normalise to NFC and lower case, split at white
    space and between letters and punctuation before anything else, and drop white
    space: a text's tokens are then those of its parts in order, and each part is
    encoded once. Parts of lower-case letters go straight to the tokenizer's model.
    Texts are encoded whole for tokenizers of any other kind.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._by_word = _splits_words(json.loads(definition))
        self._letters = str.maketrans(dict(enumerate(_byte_letters())))
        self._words: dict[str, bytes] = {"": b""}

    def _parts(self, text: str) -> list[str]:
        """Split at blanks and line ends, and before punctuation that ends a word."""
        if "<|" not in text:  # else it may hold a special token, which is matched as it stands
            lower = text.lower()
            if text.isascii():
                text = lower
            elif "Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower):
                text = lower
            text = _ENDING.sub(r" \1", text)
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return [np.array(found.ids, "<u4").tobytes() for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = [self._parts(t) for t in texts]
        words = self._words
        if len(words) > _MOST_WORDS:
            words.clear()
            words[""] = b""
        new = list(set().union(*split).difference(words)) if split else []
        other = []
        for word in new:
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                pieces = self._model.tokenize(word.encode().decode("latin-1").translate(self._letters))
                words[word] = struct.pack(f"<{len(pieces)}I", *[p.id for p in pieces])
            else:
                other.append(word)
        for i in range(0, len(other), 4000):
            part = other[i : i + 4000]
            for word, found in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                words[word] = np.array(found.ids, "<u4").tobytes()
        encoded = [b"".join(map(words.__getitem__, s)) for s in split]
        for word in new:
            if len(word) > _KEPT_LENGTH:
                del words[word]
        return encoded


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, ids, tokens, before``: each document's tokens and their number.

    ``ids`` holds little-endian unsigned 32-bit ids and ends with ``end_id``; a null
    or empty text has only that one. ``before`` counts the tokens of earlier
    documents in the same task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, before = CachedTokenizer(definition.value), 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = [x + end for x in tokenizer.encode(part["text"].fillna("").tolist())]
                tokens = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
                total = before + tokens.cumsum()
                yield pd.DataFrame({id_col: part["id"].to_numpy(), "ids": ids, "tokens": tokens, "before": total - tokens})
                before = int(total[-1])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(encode, f"`{id_col}` {id_type}, ids binary, tokens long, before long")


def packed(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row for each piece of a document that lies in one sequence.

    Columns: ``id_col``; ``start``, the piece's place in its document; ``ids``, its
    tokens; ``doc_tokens``, the document's tokens; ``sequence_id`` from 0; ``offset``,
    the piece's place in the sequence. A document that crosses a cut has a piece on
    either side. Repeated rows are packed as often as they occur. An empty table
    gives no rows.
    """
    rows = saved(tokenized(docs, tokenizer_file, end_id, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()), "tokens")
    rows = rows.withColumn("_task", F.shiftright("_row", _ROW_BITS))
    totals = rows.groupBy("_task").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_offset"))
    first, end = F.col("_offset") + F.col("before"), F.col("_offset") + F.col("before") + F.col("tokens")
    sequences = F.sequence(F.floor(first / length), F.floor((end - 1) / length))
    cut = F.col("sequence_id") * length
    start = F.greatest(cut - F.col("_first"), F.lit(0))
    stop = F.least(cut + length - F.col("_first"), F.col("tokens"))
    return (
        rows.join(F.broadcast(offsets), "_task")
        .withColumn("_first", first)
        .withColumn("sequence_id", F.explode(sequences))
        .select(
            id_col,
            start.alias("start"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int")).alias("ids"),
            F.col("tokens").alias("doc_tokens"),
            "sequence_id",
            (F.col("_first") + start - cut).alias("offset"),
        )
    )
