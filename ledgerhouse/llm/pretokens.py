"""Splitting text into the pieces that a byte-pair tokenizer encodes independently of each other.

A byte-pair tokenizer merges only within such a piece (pre-token), so whatever it gives for a text follows from what
it gives for the text's distinct pieces. Natural text repeats its pieces, which makes encoding each of them once many
times cheaper than encoding the text.

The patterns cover characters up to U+024F (Latin), for which letters, digits and white space are listed here. Texts
with other characters go to the tokenizer whole, so results never depend on which Unicode version a library has.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from ledgerhouse.llm.byte_pairs import SPLIT_PATTERN

LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBER = "0-9²³¹¼-¾"
SPACE = "\t-\r \x85\xa0"
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
SUFFIX = "'s|'t|'re|'ve|'m|'ll|'d"
#: Pieces of tokenizers that drop white space and take digits one by one.
WORD_PIECES = re.compile(f"{SUFFIX}|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")

def load_tokenizer(data: str):
    """A tokenizer from the text of its JSON file, encoding on the calling thread only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_values() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Printable characters up to U+00FF stand for themselves, and those from U+0100 on for the other bytes in turn.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def id_encoder(data: str) -> Callable[[str], np.ndarray]:
    """The ids of a text by a byte-level tokenizer file, kept for the life of the Python worker.

    Latin texts are encoded by the same merges in a faster library, all others by the file's own.
    """
    import tiktoken

    tokenizer, model = load_tokenizer(data), json.loads(data)
    value = byte_values()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(map(value.__getitem__, token)): n for token, n in model["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("latin", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if BEYOND_LATIN.search(text):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        return fast.encode_to_numpy(text, allowed_special="all").view(np.int32)

    return encode


def split_special(text: str, special: re.Pattern) -> Iterator[tuple[str, bool]]:
    """The text in order, cut at special strings; True marks those."""
    at = 0
    for match in special.finditer(text):
        yield text[at:match.start()], False
        yield match[0], True
        at = match.end()
    yield text[at:], False
