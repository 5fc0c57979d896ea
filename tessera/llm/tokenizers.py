"""Tokenizer files as small objects that tasks load once per Python worker.

The file is read where the job is planned and travels to the tasks as a broadcast
variable; its size is that of the tokenizer, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def published(spark: SparkSession, path: str) -> tuple[Broadcast, str]:
    """The contents of a tokenizer file for the tasks, and their SHA-256 as its version."""
    with open(path, "rb") as file:
        data = file.read()
    return spark.sparkContext.broadcast(data), hashlib.sha256(data).hexdigest()


@lru_cache(maxsize=2)
def byte_level(data: bytes):
    """The tokenizers library's object for a JSON file."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(data.decode())


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def pieces(data: bytes) -> list[bytes]:
    """The bytes of every id of a byte-level JSON tokenizer, in order of id."""
    table, spec = byte_of_char(), json.loads(data)
    added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    own = {i: bytes(table[c] for c in piece) for piece, i in spec["model"]["vocab"].items() if i not in added}
    found = own | added
    return [found.get(i, b"") for i in range(max(found) + 1)]


def special_strings(data: bytes) -> list[str]:
    """Strings that the tokenizer takes as one token wherever they occur in a text."""
    return [t["content"] for t in json.loads(data)["added_tokens"]]


@lru_cache(maxsize=2)
def counter(data: bytes):
    """A function from a text to its number of tokens, without added special tokens.

    JSON files of plain byte-level BPE, where the merges stand in order of id, are run by
    tiktoken, which gives the same tokens several times faster; other JSON files by
    tokenizers; other files are sentencepiece models.
    """
    if not data.lstrip().startswith(b"{"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda text: len(model.encode(text, num_threads=1))
    spec = json.loads(data)
    if (pattern := plain_pattern(spec)) is not None:
        import tiktoken

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {piece: i for i, piece in enumerate(pieces(data)) if i not in special.values()}
        encoding = tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

        def count(text: str) -> int:
            # tiktoken fails on very long runs of white space, which the tokenizers library can read.
            if len(text) >= LONG_BLANK and any(m.end() - m.start() >= LONG_BLANK for m in re.finditer(r"\s++", text)):
                return len(byte_level(data).encode(text, add_special_tokens=False).ids)
            return len(encoding.encode(text, allowed_special="all"))

        return count
    tokenizer = byte_level(data)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


LONG_BLANK = 100_000
#: How byte-level BPE splits a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def plain_pattern(spec: dict) -> str | None:
    """The word pattern of a JSON tokenizer that is nothing but byte-level BPE, else None."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (
        spec.get("normalizer") is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
        and split.get("use_regex", True) and model.get("type", "BPE") == "BPE" and not model.get("dropout")
        and not model.get("ignore_merges") and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])
    )
    if not plain:
        return None
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    ids = [model["vocab"]["".join(pair)] for pair in pairs]
    return WORD_PATTERN if all(a < b for a, b in zip(ids, ids[1:], strict=False)) else None
