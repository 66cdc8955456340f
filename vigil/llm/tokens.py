"""Token ids of whole texts by a tokenizer file, fast enough for corpora: each distinct chunk is encoded once."""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa

# Unicode white space; both kinds of tokenizer split or drop text there.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]").findall
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
LETTERS = re.compile(f" ?[{LATIN}]+").fullmatch
LETTERS_THEN_SIGNS = re.compile(rf" ?[{LATIN}]+(?=[!-&(-/:-@\[-`{{-~]+\Z)").match
# Byte-level vocabularies write a byte that has no visible Latin-1 character as the next one from U+0100 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
VISIBLE = {b: 256 + n for n, b in enumerate(HIDDEN)}
KEPT_CHUNKS = 1_000_000  # about 200 MB per Python process


def tokenizer_spec(folder: str | None, name: str) -> str:
    """The text of a tokenizer file, read where the job is started and sent to the tasks with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TextEncoder(dict):
    """Maps a chunk of text to its ids as little-endian unsigned 32-bit integers.

    A tokenizer that splits text into words before merging gives a chunk the
    same ids alone and inside its text, as long as chunks end where white
    space begins.  So ids of a text are its chunks' ids end to end.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        form = " Ab" if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(" Ab")
        form = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(form))
        self.lower = form == "ab"

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(self) >= KEPT_CHUNKS:  # forget the older half; frequent chunks come back at once
            newer = list(islice(self.items(), KEPT_CHUNKS // 2, None))
            self.clear()
            self.update(newer)
        if len(chunk) <= 100:
            self[chunk] = ids
        return ids

    def encode(self, chunk: str) -> bytes:
        """Ids of a chunk not met lately; plain letters go straight to the merge step, which is all they need."""
        if LETTERS(chunk):
            word = chunk.strip(" ").lower() if self.lower else chunk
            word = word.encode().decode("latin-1").translate(VISIBLE)
            ids = [token.id for token in self.tokenizer.model.tokenize(word)]
        elif split := LETTERS_THEN_SIGNS(chunk):
            return self[split[0]] + self[chunk[split.end():]]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str | None, end_id: int | None = None) -> bytes:
        """All ids of a text (null: none), then ``end_id`` if given."""
        end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
        return b"".join(map(self.__getitem__, CHUNKS(text or ""))) + end


# How byte-level tokenizers split text before they merge its bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Whole texts by a byte-level vocabulary, merged by rank: the same ids in less time, and nothing to remember."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str | None, end_id: int | None = None) -> bytes:
        ids = self.encoding.encode_to_numpy(text or "", disallowed_special=())
        return (ids if end_id is None else np.append(ids, np.uint32(end_id))).astype("<u4").tobytes()


def byte_ranks(spec: str) -> dict[bytes, int] | None:
    """A tokenizer file's tokens as bytes, if it merges bytes in the order of their ids and does nothing else to a text."""
    file = json.loads(spec)
    model, split = file["model"], file["pre_tokenizer"] or {}
    plain = not file["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex", True)
    if not plain or split["add_prefix_space"] or model.get("type") != "BPE" or model.get("dropout"):
        return None
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merged != sorted(merged):
        return None
    hidden = {chr(c): b for b, c in VISIBLE.items()}
    named = {token["content"] for token in file["added_tokens"]}
    return {bytes(hidden.get(c, ord(c)) for c in token): i for token, i in model["vocab"].items() if token not in named}


def id_kind(spec: str, *more: int) -> str:
    """The numpy type for a tokenizer's ids, and ``more``: 16 bits if they fit, else 32."""
    file = json.loads(spec)
    ids = [*file["model"]["vocab"].values(), *(token["id"] for token in file["added_tokens"]), *more]
    return "<u2" if max(ids) < 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def encoder(spec: str) -> TextEncoder | ByteEncoder:
    """This process's encoder for a tokenizer; what it remembers serves all later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ranks = byte_ranks(spec)
    return ByteEncoder(ranks) if ranks else TextEncoder(spec)


def encode_column(texts: pa.Array, spec: str, end_id: int | None) -> list[bytes]:
    encode = encoder(spec).ids
    return [encode(x.as_py(), end_id) for x in texts]


def crc32(ids: bytes) -> int:
    """Unsigned CRC-32 of little-endian unsigned 32-bit ids."""
    return zlib.crc32(ids)
