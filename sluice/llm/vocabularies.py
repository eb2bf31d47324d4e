"""Public tokenizer vocabularies as workers use them; each file is loaded once a process."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import cache

# White space as the Unicode property defines it; Python's \s has four control characters more.
_SPACE = r"[\t-\r \x85\xa0  -     　]"
_SPACE_RUN = re.compile(_SPACE + "{2}")
_LAST_OF_RUN = re.compile(f"(?<={_SPACE})(?={_SPACE}(?!{_SPACE})[\\s\\S])")

# The byte vocabulary's word pattern without its one look-ahead, which says that the last white
# space of a run belongs to the next word.  Texts are cut there instead: several times faster.
_WORDS = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


@cache
def byte_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """Token ids of a text under a byte-level vocabulary given as a file of ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("byte_bpe", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(text: str) -> list[int]:
        if not _SPACE_RUN.search(text):
            return encode(text)
        return [i for part in _LAST_OF_RUN.split(text) for i in encode(part)]

    return ids


@cache
def known_characters(model_file: str) -> frozenset[str]:
    """Characters with a piece of their own; a vocabulary with byte fallback spells all others in bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i)))
    return frozenset(p for p in pieces if len(p) == 1) | {" "}
