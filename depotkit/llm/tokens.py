"""Token ids of whole texts, for operators that run inside Spark tasks.

The tokenizer file defines all ids. Texts in Latin scripts get them from a
second encoder, built from the same file, that is ten times as fast.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from depotkit.llm.text import byte_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# A byte-level BPE starts a new token here, so texts can be cut
BETWEEN_WORDS = re.compile(r"(?<=[\w!-~])(?= [\w!-~])")
# Letters of Latin scripts, digits, signs and white space, which every Unicode version sorts alike
PLAIN = re.compile(r"[\t\n -~\u00c0-\u024f]*")
# More white space than the second encoder's patterns can take
GAP = re.compile(r"\s{100000}")
# How a byte-level BPE splits a text before it merges: contractions, words, numbers, signs and white space
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Ids of texts by a tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        self.plain = plain_encoder(path)

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """Loaded once a text needs it, as it takes memory in every worker."""
        return Tokenizer.from_file(self.path)

    def is_plain(self, text: str) -> bool:
        return bool(self.plain and "<|" not in text and PLAIN.fullmatch(text) and (len(text) < 100000 or not GAP.search(text)))

    def encode(self, text: str) -> np.ndarray:
        if self.is_plain(text):
            return np.array(self.plain.encode_ordinary(text), "<u4")
        ids: list[int] = []
        for plain, pieces in itertools.groupby(BETWEEN_WORDS.split(text), self.is_plain):
            part = "".join(pieces)
            ids += self.plain.encode_ordinary(part) if plain else self.tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(ids, "<u4")


def plain_encoder(path: str) -> tiktoken.Encoding | None:
    """The merges of a tokenizer file in a faster encoder, or None if the file
    does more than merge bytes in order of their ids."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model, before = file["model"], file["pre_tokenizer"] or {}
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
    vocabulary = model["vocab"]
    if (model["type"] != "BPE" or file["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex") or any(t["content"][:2] != "<|" for t in file["added_tokens"])
            or [vocabulary[m] for m in merges] != list(range(256, 256 + len(merges)))):
        return None
    # the file writes each byte as a printable character: the printable ones stand for themselves, the others follow from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(c): b for c, b in [*zip(printable, printable), *zip(range(256, 512), others)]}
    return tiktoken.Encoding("plain", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={bytes(byte[c] for c in token): i for token, i in vocabulary.items()})


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str | None = None) -> Encoder:
    """A byte-level BPE from a tokenizer file, which every executor must be
    able to open; by default one in the folder TOKENIZER_DIR names there.
    Names of special tokens in a text get the ids of those tokens."""
    return Encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def document_ids(batches: Iterator[pa.RecordBatch], vocabulary: str | None, end: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids of a few megabytes of documents at a time and their token ids, each
    closed by the ``end`` id. NULL counts as an empty text, which has the end
    id alone."""
    encode = encoder(vocabulary).encode
    for batch in batches:
        for first, _, at in byte_slices(batch.column("text")):
            part = batch.slice(first, len(at) - 1)
            yield part.column("id"), [np.append(encode(text.as_py() or ""), np.uint32(end)).astype("<u4")
                                      for text in part.column("text")]
